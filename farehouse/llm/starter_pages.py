"""Synthetic labelled pages for training the default extractor: random text in common site layouts.

A page marks its sections with semantic tags, with class names, or not at all. The wording carries
no signal about what is an article, so the model learns layouts and is language-independent.
"""

import random
from collections.abc import Iterator

# Semantic tags and common class names for each page section.
_SECTION_MARKUP = {
    "content": ("article article main", "content entry-content post story articleBody"),
    "menu": ("nav", "menu navbar breadcrumbs main-nav pagination"),
    "header": ("header", "header masthead topbar site-header"),
    "footer": ("footer", "footer site-footer legal bottom"),
    "sidebar": ("aside", "sidebar widget right-rail"),
    "form": ("form", "newsletter signup search-box"),
    "notice": ("", "cookie-banner notice consent popup"),
    "advert": ("", "ad advert sponsored promo ad-slot"),
    "extras": ("", "share related-posts social tags post-meta"),
    "comments": ("", "comments comment-list discussion responses"),
}
# Common boilerplate phrases by section.
_PHRASES = {
    "footer": ("© 2020 Example. All rights reserved.", "Privacy policy and terms"),
    "form": ("Subscribe to our newsletter.", "Sign up for updates"),
    "notice": (
        "This site uses cookies to give you the best experience.",
        "We use cookies",
    ),
    "advert": ("Advertisement", "Sponsored: save today!"),
}


def generate_labelled_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield (html, main text) pairs. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    for _ in range(count):
        page = _PageGenerator(rng)
        yield page.html(), "\n".join(page.main_blocks)


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._style = rng.choices(["tags", "classes", "bare"], [4, 4, 2])[0]
        self._marks_article = self._style != "bare" and rng.random() < 0.85
        use_table = self._style == "bare" and rng.random() < 0.4
        self._frame = (
            "<table>{}</table>" if use_table else rng.choice(["{}", "<div>{}</div>"])
        )
        self._box = "<tr><td>{}</td></tr>" if use_table else "<div>{}</div>"
        self.main_blocks: list[str] = []

    def html(self) -> str:
        preamble = self._some("notice", "header", "menu", "advert", "sidebar")
        if self._marks_article and self._chance.random() < 0.3:
            preamble += self._chance.choice(["<div>{}</div>", "<p>{}</p>"]).format(
                self._prose()
            )
        content = self._article() + self._some(
            "extras", "comments", "advert", "sidebar"
        )
        if self._style != "bare" and self._chance.random() < 0.3:
            template = self._chance.choice(
                ["<main>{}</main>", '<div id="main">{}</div>']
            )
            content = template.format(content)
        body = preamble + content + self._some("form", "footer", "notice")
        return f"<html><body>{self._frame.format(body)}</body></html>"

    def _article(self) -> str:
        title = (
            self._main("h1", self._words(2, 10)) if self._chance.random() < 0.8 else ""
        )
        if self._style != "bare" and self._chance.random() < 0.15:
            title = self._marked("header", f"{title}<p>{self._words(2, 6)}</p>")
        body = title + "".join(
            self._passage() for _ in range(self._chance.choice([1, 1, 3, 6, 12]))
        )
        if not self._marks_article:
            return self._chance.choice([self._box, self._box, "{}"]).format(body)
        return self._marked("content", body)

    def _passage(self) -> str:
        kind = self._chance.choices(
            ["p", "other", "list", "table", "inset"], [12, 3, 1, 1, 3]
        )[0]
        if kind == "list":
            return f"<ul>{''.join(self._main('li', self._words(1, 12)) for _ in range(3))}</ul>"
        if kind == "table":
            cells = "".join(self._main("td", self._words(1, 4)) for _ in range(3))
            return f"<table><tr>{cells}</tr></table>"
        if kind == "inset" and self._style != "bare":
            return self._furniture(self._chance.choice(list(_SECTION_MARKUP)[1:]))
        if kind == "other":
            tag = self._chance.choice(
                ["h2", "h3", "blockquote", "pre", "div", "section"]
            )
            return self._main(tag, self._words(2, 8 if tag[0] == "h" else 50))
        if self._style != "bare" and self._chance.random() < 0.1:
            # Articles can also contain copyright notices or mention cookies.
            return self._main(
                "p", self._chance.choice(self._chance.choice([*_PHRASES.values()]))
            )
        return self._main("p", self._prose())

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        if self._chance.random() < 0.15:
            first, space, rest = text.partition(" ")
            text = f'<a href="/">{first}</a>{space}{rest}'
        return f"<{tag}>{text}</{tag}>"

    def _some(self, *sections: str) -> str:
        return "".join(
            self._furniture(section)
            for section in sections
            if self._chance.random() < 0.6
        )

    def _furniture(self, section: str) -> str:
        choice = self._chance.choice
        is_bare = self._style == "bare"
        if section == "comments":
            content_templates = [
                "<article>{}</article>",
                '<div class="content">{}</div>',
            ] * (not is_bare)
            template = choice(["<li>{}</li>", "<div>{}</div>", *content_templates])
            comments = (
                template.format(f"<p>{self._prose()}</p>")
                for _ in range(choice([1, 3, 5]))
            )
            heading = (
                "Comments"
                if is_bare or self._chance.random() < 0.3
                else self._words(1, 3)
            )
            inner_html = f"<h3>{heading}</h3>{''.join(comments)}"
        elif section in _PHRASES and (is_bare or self._chance.random() < 0.4):
            inner_html = choice(["{}", "<p>{}</p>"]).format(choice(_PHRASES[section]))
        elif is_bare or self._chance.random() < (0.8 if section == "menu" else 0.3):
            template = choice(["<li>{}</li>", "<li>{}</li>", "{} | ", "<p>{}</p>"])
            links = (
                f'<a href="/">{self._words(1, 4)}</a>' for _ in range(choice([1, 3, 6]))
            )
            inner_html = choice(["<ul>{}</ul>", "{}"]).format(
                "".join(map(template.format, links))
            )
        else:
            template = choice(
                ["{}", "<p>{}</p>", "<p>{}</p>", "<h1>{}</h1>", "<h3>{}</h3>"]
            )
            inner_html = template.format(
                self._words(1, 5) if "<h" in template else self._prose()
            )
        return self._marked(section, inner_html)

    def _marked(self, section: str, inner_html: str) -> str:
        tags, classes = (names.split() for names in _SECTION_MARKUP[section])
        if self._style == "bare":
            return self._box.format(inner_html)
        if self._style == "tags" and tags:
            tag = self._chance.choice(tags)
            return f"<{tag}>{inner_html}</{tag}>"
        tag = self._chance.choice(["div", "div", "section"])
        return f'<{tag} class="{self._chance.choice(classes)}">{inner_html}</{tag}>'

    def _prose(self) -> str:
        ending = "." if self._chance.random() < 0.8 else ""
        return self._words(1, self._chance.choice([4, 30, 120])) + ending

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._chance.choices(
            range(2, 9), k=self._chance.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._chance.choices("aeinorst", k=length)) for length in lengths
        )
