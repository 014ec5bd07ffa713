"""Exact-size random samples and splits that don't depend on row order.

Uses bottom-k sampling: each row gets a sample key, and the rows with the smallest keys are
selected. The key is a hash of the seed, the row's content and its index among identical rows. No
row ID is needed, duplicates are sampled independently, and the result is stable across task
retries and repartitioning.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from farehouse.functions.hashing import row_hash
from farehouse.functions.literals import double_literal, identifier
from farehouse.operators.grouping import aggregate
from farehouse.operators.joins import broadcast_if_small
from farehouse.operators.scratch import materialize

_SAMPLE_KEY_COLUMNS = ("_ticket", "_tiebreak")
_SAMPLE_KEY_BITS = 63
_HISTOGRAM_BITS = 10
# Maximum number of sample keys to sort in a single task.
_SORTED_TICKETS = 100_000
# Maximum number of duplicates of one row to enumerate in a single block.
_COPY_BLOCK = 65_536
# Prefilter rows when the inclusion probability is below this threshold.
_SCREENING_CHANCE = 0.1
# With 60 prefilter hits expected, the probability of getting fewer than 10 is below 1e-15.
_EXPECTED_SIGHTINGS, _NEEDED_SIGHTINGS = 60, 10


def exact_sample(
    rows: DataFrame, size: int, seed: int, total: int | None = None
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all if there are fewer.

    ``total`` is the input row count, if already known.
    """
    total = rows.count() if total is None else total
    if total <= size:
        return rows
    sampler = _BottomKSampler(
        _sample_candidates(rows, _inclusion_probability(size, total), seed)
    )
    return sampler.tickets.filter(sampler.is_among_lowest(size)).drop(
        *_SAMPLE_KEY_COLUMNS
    )


def exact_split(
    rows: DataFrame, test_fraction: float, seed: int, sample_size: int | None = None
) -> DataFrame:
    """Add ``split_name``: 'test' for exactly ``test_fraction`` of rows (rounded up), else 'train'.

    If ``sample_size`` is set, only the rows that ``exact_sample`` would select are kept and split.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"the test share must lie between 0 and 1: {test_fraction}")
    probability = (
        1 if sample_size is None else _inclusion_probability(sample_size, rows.count())
    )
    sampler = _BottomKSampler(_sample_candidates(rows, probability, seed))
    row_count = sampler.size if sample_size is None else min(sample_size, sampler.size)
    is_test = sampler.is_among_lowest(
        math.ceil(row_count * Fraction(str(test_fraction)))
    )
    sampled = sampler.tickets.filter(sampler.is_among_lowest(row_count))
    return sampled.selectExpr(
        "*", f"if({is_test}, 'test', 'train') AS split_name"
    ).drop(*_SAMPLE_KEY_COLUMNS)


class _BottomKSampler:
    """Materializes candidate rows and finds the k smallest sample keys without a global sort."""

    def __init__(self, keyed_df: DataFrame):
        self.tickets = materialize(keyed_df, "tickets")
        self._histogram = _histogram(self.tickets, _SAMPLE_KEY_BITS - _HISTOGRAM_BITS)
        self.size = sum(count for _, count in self._histogram)

    def is_among_lowest(self, k: int) -> str:
        """Return a SQL predicate that matches exactly the ``k`` smallest sample keys.

        Histograms of the leading bits narrow the range containing the k-th key by about 1000x per
        pass, until the remaining bucket is small enough to sort.
        """
        if k in (0, self.size):
            return "true" if k else "false"
        df = self.tickets
        histogram = self._histogram
        shift = _SAMPLE_KEY_BITS - _HISTOGRAM_BITS
        while True:
            for prefix, count in histogram:
                if k <= count:
                    break
                k -= count
            df = df.filter(f"shiftright(_ticket, {shift}) = {prefix}L")
            if count <= _SORTED_TICKETS or shift < _HISTOGRAM_BITS:
                break
            shift -= _HISTOGRAM_BITS
            histogram = _histogram(df, shift)
        bottom_k = (
            df.select(*_SAMPLE_KEY_COLUMNS).orderBy(*_SAMPLE_KEY_COLUMNS).limit(k)
        )
        [[(cutoff, tiebreak)]] = bottom_k.selectExpr(
            "max(struct(_ticket, _tiebreak))"
        ).collect()
        return (
            f"(_ticket < {cutoff}L OR _ticket = {cutoff}L AND _tiebreak <= {tiebreak})"
        )


def _histogram(keyed_df: DataFrame, shift: int) -> list[tuple[int, int]]:
    counts = aggregate(
        keyed_df, [f"shiftright(_ticket, {shift}) AS prefix"], "count(*)"
    )
    return sorted(counts.collect())


def _inclusion_probability(size: int, total: int) -> float:
    """Return a sampling rate that yields at least ``size`` rows, except with probability 1e-21."""
    if size < 0:
        raise ValueError(f"the size of a sample cannot be negative: {size}")
    return (size + 10 * math.sqrt(size) + 100) / max(total, 1)


def _sample_candidates(rows: DataFrame, probability: float, seed: int) -> DataFrame:
    """Return a Bernoulli sample of the rows at the given probability, with sample keys added.

    For each distinct row, the index of its first sampled copy, ``_entrant``, is drawn directly from
    the geometric distribution. At low probabilities, nearly all rows have too few copies to reach
    that index and are filtered out before duplicates are counted.
    """
    if probability >= 1:
        keyed_df = _assign_sample_keys(
            _with_fingerprint(_count_copies(rows), rows.columns, seed)
        )
    else:
        skip_count = f"floor(ln({_uniform_hash_sql('_high')}) / {double_literal(math.log1p(-probability))})"
        candidates = _with_fingerprint(rows, rows.columns, seed)
        candidates = candidates.selectExpr("*", f"{skip_count} + 1 AS _entrant")
        if probability < _SCREENING_CHANCE:
            candidates = _prefilter_candidates(candidates)
        later_copy_sampled = f"_copy > _entrant AND {_uniform_hash_sql('_low, _copy')} <= {double_literal(probability)}"
        keyed_df = _assign_sample_keys(_count_copies(candidates)).filter(
            f"_copy = _entrant OR {later_copy_sampled}"
        )
    return keyed_df.selectExpr(*map(identifier, rows.columns), *_SAMPLE_KEY_COLUMNS)


def _prefilter_candidates(candidates: DataFrame) -> DataFrame:
    """Drop most rows with fewer than ``_entrant`` copies, keeping all other rows.

    Rows are subsampled at a rate inversely proportional to ``_entrant``, and only the hits are
    counted. The hit count grows with the sample size, but only logarithmically with the input size.
    """
    random_draws = candidates.selectExpr("_high", "_entrant", "rand() AS _luck")
    hits = random_draws.filter(f"_luck * _entrant < {_EXPECTED_SIGHTINGS}")
    has_min_hits = f"count(*) >= least(_entrant, {_NEEDED_SIGHTINGS}) AS enough"
    eligible = (
        aggregate(hits, ["_high", "_entrant"], has_min_hits)
        .filter("enough")
        .select("_high")
    )
    return candidates.join(
        broadcast_if_small(materialize(eligible, "hopefuls")), "_high", "left_semi"
    )


def _assign_sample_keys(distinct_df: DataFrame) -> DataFrame:
    """Explode each row into ``_copies`` rows and assign each ``_copy`` its own sample key.

    Heavily duplicated rows are first split into blocks and repartitioned to avoid skew.
    """
    num_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    single_block = distinct_df.filter(f"_copies <= {_COPY_BLOCK}").selectExpr(
        "*", "1L AS _first"
    )
    multi_block = (
        distinct_df.filter(f"_copies > {_COPY_BLOCK}")
        .selectExpr("*", f"explode(sequence(1L, _copies, {_COPY_BLOCK}L)) AS _first")
        .repartition(num_partitions, "_low", "_first")
    )
    block_end = f"least(_first + {_COPY_BLOCK - 1}, _copies)"
    exploded = single_block.union(multi_block).selectExpr(
        "*", f"explode(sequence(_first, {block_end})) AS _copy"
    )
    return exploded.selectExpr(
        "*",
        f"shiftrightunsigned(xxhash64(_high, _low, _copy), {64 - _SAMPLE_KEY_BITS}) AS _ticket",
        "hash(_high, _low, _copy) AS _tiebreak",
    )


def _with_fingerprint(rows: DataFrame, content: Sequence[str], seed: int) -> DataFrame:
    """Add a 128-bit hash of the seed and the content columns."""
    high = row_hash(content, seed, 0)
    low = row_hash(content, seed, 1)
    return rows.selectExpr("*", f"{high} AS _high", f"{low} AS _low")


def _count_copies(rows: DataFrame) -> DataFrame:
    return aggregate(rows, map(identifier, rows.columns), "count(*) AS _copies")


def _uniform_hash_sql(exprs: str) -> str:
    """Return SQL that hashes the expressions to a deterministic, uniform value in (0, 1]."""
    return f"((shiftrightunsigned(xxhash64({exprs}), 11) + 1) / {2**53}D)"
