"""Secret scanning that classifies matches by owner count, using only built-in Spark functions.

A value published by many owners is treated as a documentation example. A high-entropy value unique
to one owner is probably a live credential, however many of that owner's repositories contain it.
Values are hashed on extraction, so raw values and texts are never shuffled or stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.literals import identifier, text_literal
from farehouse.llm.expressions import let, prefix_sums
from farehouse.llm.workspace import materialize_result


@dataclass(frozen=True)
class Detector:
    """A Java regex detector. The value captured by ``group`` must be at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Matches from these detectors are reported regardless of the verdict.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
# Broader detectors, whose matches are reported only if the verdict is 'live'.
WIDE_DETECTORS = (
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]++)@", group=1, min_length=6),
    Detector("bearer", r"Bearer +([A-Za-z0-9._~+/=-]++)", group=1, min_length=16),
    Detector(
        "private_key",
        r"PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END",
        group=1,
        min_length=40,
    ),
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*[0-9])(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]++=*",
    ),
)

# Words and character sequences that identify placeholder values.
_PLACEHOLDERS = (
    r"(?i)example|sample|dummy|change.?me|placeholder|redacted|your[_-]|x{5}|12345678"
)


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    max_owners: int = 2,
    min_entropy_bits: float = 28.0,
    ids: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per candidate secret in the ``text`` column of ``docs``.

    ``repository`` and ``owner`` are column names in ``docs``. The result has the ``ids``, ``kind``,
    ``start`` and ``end`` (match offsets in code points, end exclusive), ``value_sha256``,
    ``n_repositories``, ``n_owners``, ``verdict`` and ``reported``. The verdict is 'example' for a
    value shared by more than ``max_owners`` owners. Other values are 'weak' if they are
    placeholders or have less than ``min_entropy_bits`` of character entropy, and 'live' otherwise.

    Null and empty texts have no candidates, and texts are never truncated. Null counts as a single
    owner, or as a single repository within its owner. Duplicate rows produce duplicate candidates
    but do not increase the owner or repository counts. Other columns are ignored.
    """
    candidates = materialize_result(
        _find_candidates(docs, ids, repository, owner, min_entropy_bits),
        "secret-candidates",
    )
    # Each step aggregates map-side first, so heavily skewed values stay cheap.
    ownership = (
        candidates.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(expr("sum(count) AS n_repositories"), expr("count(*) AS n_owners"))
    )
    verdict = (
        f"CASE WHEN n_owners > {max_owners} THEN 'example'"
        " WHEN looks_random THEN 'live' ELSE 'weak' END"
    )
    return candidates.join(
        materialize_result(ownership, "secret-ownership"), "value_sha256"
    ).selectExpr(
        *map(identifier, ids),
        "kind",
        "start",
        "end",
        "value_sha256",
        "n_repositories",
        "n_owners",
        f"{verdict} AS verdict",
        f"array_contains({detector_kinds_array(BASE_DETECTORS)}, kind) OR {verdict} = 'live' AS reported",
    )


def detector_kinds_array(detectors: Sequence[Detector]) -> str:
    """Return the detectors' kinds as a SQL array literal."""
    return f"array({', '.join(text_literal(detector.kind) for detector in detectors)})"


def _find_candidates(
    docs: DataFrame,
    ids: Sequence[str],
    repository: str,
    owner: str,
    min_entropy_bits: float,
) -> DataFrame:
    matches = ", ".join(map(_extract_matches, BASE_DETECTORS + WIDE_DETECTORS))
    is_placeholder = f"value RLIKE {text_literal(_PLACEHOLDERS)}"
    looks_random = f"{_entropy_bits('value')} >= {min_entropy_bits} AND NOT {is_placeholder} AS looks_random"
    return (
        docs.selectExpr(
            *map(identifier, ids),
            f"CAST({identifier(repository)} AS STRING) AS repository",
            f"CAST({identifier(owner)} AS STRING) AS owner",
            "coalesce(CAST(text AS STRING), '') AS text",
        )
        .selectExpr("* EXCEPT (text)", f"inline(concat({matches}))")
        .selectExpr(
            "* EXCEPT (value)", "sha2(value, 256) AS value_sha256", looks_random
        )
    )


def _extract_matches(detector: Detector) -> str:
    """Build SQL that extracts a detector's matches with their offsets.

    Spark does not return match positions, so they are computed as prefix sums of the lengths of the
    matches and the gaps between them.
    """
    pattern = text_literal(detector.pattern)
    offset_deltas = (
        "transform(_found, (_match, _at) -> length(_gaps[_at]) + length(_match))"
    )
    span_struct = (
        f"named_struct('kind', {text_literal(detector.kind)}, 'start', _ends[_at] - length(_match),"
        " 'end', _ends[_at], 'value', _values[_at])"
    )
    spans = let(
        f"filter(transform(_found, (_match, _at) -> {span_struct}),"
        f" _span -> length(_span.value) >= {detector.min_length})",
        _gaps=f"split(text, {pattern})",
        _values=f"regexp_extract_all(text, {pattern}, {detector.group})",
        _ends=prefix_sums(offset_deltas),
    )
    return let(
        f"IF(size(_found) = 0, array(), {spans})",
        _found=f"regexp_extract_all(text, {pattern}, 0)",
    )


def _entropy_bits(value: str) -> str:
    """Build SQL for a value's length multiplied by its per-character Shannon entropy, in bits."""
    char_counts = (
        f"transform(array_distinct(split({value}, '')),"
        f" _character -> length({value}) - length(replace({value}, _character)))"
    )
    return f"aggregate({char_counts}, 0D, (_bits, _n) -> _bits + _n * log2(length({value}) / _n))"
