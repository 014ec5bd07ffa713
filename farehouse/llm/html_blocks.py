"""Extract leaf text blocks from HTML, with features derived from their ancestors and text."""

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by rendering behaviour: block-level, not rendered as page text, and void.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio canvas datalist iframe noscript object script select style svg template textarea title
    video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a tag name, class, id or role that usually identify each page section.
_SECTION_KEYWORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads advert advertisement advertising promo promoted sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toc toolbar",
    "extras": "byline meta recommended related share sharing social tags",
    "form": "button form login newsletter search signup subscribe",
    "sidebar": "aside complementary rail side sidebar widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner header logo masthead top topbar",
    "content": "article content entry main post prose story",
}
_SECTION_BY_KEYWORD = {
    word: section
    for section, words in _SECTION_KEYWORDS.items()
    for word in words.split()
}
# Classes such as "has-sidebar" describe the surrounding layout and do not identify a section.
_LAYOUT_CLASS = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Phrases common in short boilerplate blocks.
_BOILERPLATE_PATTERN = re.compile(
    "©|advertisement|all rights reserved|cookies|log in|newsletter|privacy policy|read more"
    "|share this|sign in|sign up|sponsored|subscribe"
)
# Headings that introduce trailing sections such as reader comments or related articles.
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
_TRAILING_SECTION_HEADING = re.compile(
    r"(\d+ |reader'?s?'? )?(comments|replies|responses)\W*\d*\W*|1 comment"
    r"|leave a (comment|reply)|(more|related) (articles|posts|stories)",
    re.IGNORECASE,
)


class Block(NamedTuple):
    """The text between two block boundaries, with whitespace collapsed."""

    text: str
    features: tuple[str, ...]


class _ElementContext(NamedTuple):
    """State that an element inherits from its ancestors."""

    block_tag: str = "body"
    tags: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()
    nearest_part: str = "none"
    unseen: bool = False


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order. Malformed HTML is parsed on a best-effort basis."""
    parser = _BlockParser()
    # Marked sections have no meaning in HTML, and HTMLParser raises on unknown ones.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    wrappers = _find_page_wrappers(parser.blocks)
    contexts = [
        _strip_wrappers(ctx, wrappers) if wrappers else ctx
        for _, ctx, _ in parser.blocks
    ]
    content_contexts = [ctx for ctx in contexts if ctx.parts == {"content"}]
    page_flags = bool(content_contexts), any(
        "article" in ctx.tags for ctx in content_contexts
    )
    blocks, in_trailing_section = [], False
    for (text, _, link_density), ctx in zip(parser.blocks, contexts):
        if ctx.block_tag in _HEADINGS:
            in_trailing_section |= bool(_TRAILING_SECTION_HEADING.fullmatch(text))
            in_trailing_section &= ctx.block_tag != "h1"
        text_features = _text_features(text, link_density, in_trailing_section)
        # Add a second copy of the text features when the markup identifies no section.
        text_features += tuple(
            f"unmarked {name}" for name in text_features if not ctx.parts
        )
        blocks.append(Block(text, _context_features(ctx, *page_flags) + text_features))
    return blocks


def _find_page_wrappers(
    blocks: list[tuple[str, _ElementContext, float]],
) -> frozenset[str]:
    """Find sections that contain the title and most of the text, such as a page-wide form."""
    title_ctx = next(
        (ctx for _, ctx, _ in blocks if ctx.block_tag == "h1"), _ElementContext()
    )

    def text_fraction(section: str) -> float:
        section_chars = sum(
            len(text) for text, ctx, _ in blocks if section in ctx.parts
        )
        return section_chars / sum(len(text) for text, _, _ in blocks)

    return frozenset(
        section
        for section in title_ctx.parts - {"content", "header"}
        if text_fraction(section) > 0.75
    )


def _strip_wrappers(ctx: _ElementContext, wrappers: frozenset[str]) -> _ElementContext:
    nearest = "none" if ctx.nearest_part in wrappers else ctx.nearest_part
    return _ElementContext(
        ctx.block_tag, ctx.tags - wrappers, ctx.parts - wrappers, nearest
    )


@lru_cache(maxsize=1 << 12)
def _context_features(
    ctx: _ElementContext, page_marks_content: bool, page_has_article: bool
) -> tuple:
    return (
        f"block={ctx.block_tag}",
        f"nearest={ctx.nearest_part}",
        f"furniture={bool(ctx.parts - {'content'})}",
        f"content={page_marks_content}/{'content' in ctx.parts}/{ctx.parts == {'content'}}",
        f"article={page_has_article}/{'article' in ctx.tags}",
        f"title={ctx.block_tag == 'h1' and 'content' in ctx.parts}",
        *(f"in={tag}" for tag in sorted(ctx.tags)),
        *(f"part={section}" for section in sorted(ctx.parts)),
    )


def _text_features(text: str, link_density: float, in_trailing_section: bool) -> tuple:
    return (
        f"appendix={in_trailing_section}",
        f"length={min(len(text).bit_length(), 9)}",
        f"linked={round(4 * link_density)}",
        f"sentence={text[-1] in '.!?。'}",
        f"phrase={len(text) < 200 and bool(_BOILERPLATE_PATTERN.search(text.lower()))}",
    )


@lru_cache(maxsize=1 << 12)
def _build_child_context(
    parent: _ElementContext, tag: str, attr_text: str, hidden: bool
) -> _ElementContext:
    if tag in ("html", "body"):
        return parent
    words = _NAME_WORD.findall(_LAYOUT_CLASS.sub("", attr_text))
    matched_sections = {_SECTION_BY_KEYWORD.get(word.lower()) for word in (tag, *words)}
    section = next(
        (section for section in _SECTION_KEYWORDS if section in matched_sections), None
    )
    return _ElementContext(
        tag if tag in _BLOCK_TAGS else parent.block_tag,
        parent.tags | {tag} if tag in _BLOCK_TAGS or tag == "a" else parent.tags,
        parent.parts | {section} if section else parent.parts,
        section or parent.nearest_part,
        parent.unseen or hidden or tag in _INVISIBLE_TAGS,
    )


class _BlockParser(HTMLParser):
    """Collects each block's text, the context of its shallowest text node, and its link density."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[str, _ElementContext, float]] = []
        self._open = [("", _ElementContext())]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[tuple[int, str, _ElementContext]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._is_within_unseen_tag():
            self.end_block()
            while (block := self._open[-1][1].block_tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(block)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        attr_text, hidden = "", False
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop"):
                attr_text += f" {value or ''}"
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE.search(value or "")
            ):
                hidden = True
        self._open.append(
            (tag, _build_child_context(self._open[-1][1], tag, attr_text, hidden))
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._is_within_unseen_tag():
            self.end_block()
        while self._open_counts[tag]:
            innermost = self._open[-1][0]
            if (
                innermost in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _INVISIBLE_TAGS
            ):
                return
            self._open.pop()
            self._open_counts[innermost] -= 1
            if innermost == tag:
                return

    def handle_data(self, data: str) -> None:
        ctx = self._open[-1][1]
        if not ctx.unseen:
            self._pieces.append((len(self._open), data, ctx))

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if non_blank := [fragment for fragment in fragments if fragment[1].strip()]:
            text = " ".join("".join([data for _, data, _ in fragments]).split())
            link_chars = sum(len(data) for _, data, ctx in non_blank if "a" in ctx.tags)
            outermost_ctx = min(non_blank, key=lambda fragment: fragment[0])[2]
            self.blocks.append((text, outermost_ctx, min(link_chars / len(text), 1)))

    def _is_within_unseen_tag(self) -> bool:
        return self._open[-1][1].unseen and any(
            self._open_counts[tag] for tag in _INVISIBLE_TAGS
        )
