"""Mix sources to target weights in SQL, using a multivariate hypergeometric splitting tree.

Each source is a stream of documents in a seeded random order, repeated across epochs and truncated
at the source's target size. The stream is divided into blocks, giving the source an exact block
quota. A binary tree over the output shards splits the quotas at each node by sampling without
replacement. Blocks are therefore spread evenly across shards, source totals are exact, and each
shard's composition matches a uniform global shuffle. Finally, each shard takes its own range of
every source's permuted blocks and is shuffled locally.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylake.functions.sql import literal, aliased_columns, over, sum_columns
from replaylake.llm.tables import save, unpack
from replaylake.operators.joins import lookup_join, hint_shuffle_join

# Limited because each tree node stores one quota per source.
MAX_SOURCES = 2**16

_WORD = r"[^\x20\x09-\x0D]+"
_KEY = "struct(doc_id, source, xxhash64(text) AS digest)"
_STRIPES = 4096
_LEVELS_PER_STAGE = 8
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weight`` is evaluated against ``source`` and ``source_size``; null or negative values count
    as zero. The target size is ``share`` times the corpus word count, and each document appears at
    most ``max_epochs`` times. A source's shortfall is redistributed to the others by weight.
    """

    weight: Column
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2**12
    shard_blocks: int = 2**9
    seed: int = 0


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with one row per sample and one shuffled partition per shard.

    Adds or replaces ``shard`` and ``epoch``. See :func:`plan_mix` for null and duplicate handling.
    """
    plan, n_shards = _build_plan(docs, config)
    assignments = plan.filter("shard IS NOT NULL").select("key", "epoch", "shard")
    packed = docs.select(F.struct("*").alias("row"), *aliased_columns(key=_KEY))
    shuffled = (
        packed.join(hint_shuffle_join(assignments), "key")
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(F.xxhash64(F.lit(config.seed), "epoch", "key"))
    )
    return unpack(shuffled, shard="shard", epoch="epoch")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Assign documents to epochs and shards without shuffling any text.

    Returns one row with ``epoch`` and ``shard`` each time a document is sampled, or a single row
    with both null if it is never sampled. The other columns are ``key``, ``doc_id``, ``source``,
    ``size`` in words, ``n_rows``, ``source_size`` and ``target``.

    Documents are never split, so a source misses its target by at most half a document. The
    ``n_rows`` rows with the same id, source and text are sampled together. Null or blank texts are
    never sampled. Null sources and ids are treated as ordinary values. The result depends only on
    the rows and the config, not on row order or the cluster.
    """
    return _build_plan(docs, config)[0]


def split_quotas(
    quotas: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Split the ``quota`` of each ``source_no``, ``n_blocks`` in total, across balanced shards.

    Returns ``shard``, ``source_no``, and the shard's range of ``n`` ranks starting at ``first``.
    """

    def block_offset(shard: str) -> str:
        return f"({shard}) * {n_blocks}BD DIV {n_shards}"

    def offset_in_node(shard: str) -> str:
        return f"{block_offset(shard)} - {block_offset('low')}"

    node_seed = f"{seed}, low, high, part.source_no"
    sample_expr = hypergeometric("urn.n_all", "part.n", "urn.n_wanted", node_seed)
    left_counts = f"""
        aggregate(parts,
            struct({offset_in_node("high")} AS n_all, {offset_in_node("middle")} AS n_wanted,
                CAST(array() AS ARRAY<BIGINT>) AS drawn),
            (urn, part) -> transform(array({sample_expr}), n -> struct(
                urn.n_all - part.n AS n_all, urn.n_wanted - n AS n_wanted,
                array_append(urn.drawn, n) AS drawn))[0]).drawn"""

    def build_child(low: str, high: str, first: str, n: str) -> str:
        allocation = f"struct(part.source_no AS source_no, {first} AS first, {n} AS n)"
        parts = f"filter(zip_with(parts, drawn, (part, k) -> {allocation}), part -> part.n > 0)"
        return f"struct({low} AS low, {high} AS high, {parts} AS parts)"

    left = build_child("low", "middle", "part.first", "k")
    right = build_child("middle", "high", "part.first + k", "part.n - k")
    root_parts = "sort_array(collect_list(struct(source_no, 0L AS first, quota AS n)))"
    nodes = quotas.filter("quota > 0").agg(
        *aliased_columns(low="0", high=str(n_shards), parts=root_parts)
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = (
            nodes.selectExpr("*", "int((low + high) DIV 2) AS middle")
            .selectExpr("*", f"{left_counts} AS drawn")
            .selectExpr(
                f"inline(filter(array({left}, {right}), node -> node.low < node.high))"
            )
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(2**_LEVELS_PER_STAGE, "low")
    return nodes.selectExpr("low AS shard", "inline(parts)")


def hypergeometric(n_total: str, n_successes: str, n_draws: str, seed: str) -> str:
    """Build SQL that samples a hypergeometric distribution deterministically from ``seed``.

    Computes each outcome's log probability from the previous one and draws an exact sample with
    the Gumbel-max trick. Tail outcomes with a combined probability below 1e-21 (by Hoeffding's
    bound) are skipped.
    """
    mean = f"double({n_successes}) * {n_draws} / {n_total}"
    margin = f"5 * sqrt(least({n_successes}, {n_draws}))"
    lower_bound = (
        f"greatest(0, {n_successes} + {n_draws} - {n_total}, floor({mean} - {margin}))"
    )
    upper_bound = f"least({n_successes}, {n_draws}, ceil({mean} + {margin}))"
    pmf_ratio = f"""double({n_successes} - hits) * ({n_draws} - hits)
        / (hits + 1) / ({n_total} - {n_successes} - {n_draws} + hits + 1)"""
    uniform = f"(shiftrightunsigned(xxhash64({seed}, hits), 12) + 0.5d) / {2**52}"
    score = f"walk.log_chance - ln(-ln({uniform}))"
    return f"""
        aggregate(sequence({lower_bound}, {upper_bound}),
            struct(0d AS log_chance, struct(double('-inf') AS score, 0L AS hits) AS best),
            (walk, hits) -> struct(walk.log_chance + ln({pmf_ratio}) AS log_chance,
                greatest(walk.best, struct({score} AS score, hits AS hits)) AS best)).best.hits"""


def _build_plan(docs: DataFrame, config: MixConfig) -> tuple[DataFrame, int]:
    word_count = f"bigint(coalesce(regexp_count(text, {literal(_WORD)}), 0))"
    doc_sizes = save(
        docs.groupBy(*aliased_columns(key=_KEY, size=word_count)).agg(
            *aliased_columns(n_rows="count(*)")
        )
    )
    documents = doc_sizes.selectExpr(
        "*", "struct(key.source) AS origin", "size * n_rows AS extent"
    )
    sources = save(_with_targets(_source_sizes(documents), config))
    (n_blocks,) = sources.agg(*sum_columns("quota")).first()
    n_shards = max(math.ceil(n_blocks / config.shard_blocks), 1)

    # An affine map with a prime multiplier permutes the ranks of any quota below that prime.
    shift = f"xxhash64({config.seed}, source_no)"
    shard_quotas = split_quotas(sources, n_blocks, n_shards, config.seed)
    blocks = (
        shard_quotas.join(
            F.broadcast(sources.select("source_no", "quota")), "source_no"
        )
        .selectExpr("*", "explode(sequence(first, first + n - 1)) AS rank")
        .selectExpr(
            "source_no",
            f"bigint(pmod(rank * {_PRIME}BD + {shift}, quota)) AS block",
            "shard",
        )
    )

    # Assign each sampled document to the block containing its midpoint.
    midpoint = "epoch * source_size + start + extent / 2"
    is_sampled = f"size > 0 AND {midpoint} < target"
    epochs = f"filter(sequence(0, {config.max_epochs - 1}), epoch -> {is_sampled})"
    samples = (
        _with_start_offsets(documents.join(F.broadcast(sources), "origin"), config.seed)
        .selectExpr("*", f"explode_outer({epochs}) AS epoch")
        .selectExpr("*", f"floor(({midpoint}) / {config.block_words}) AS block")
    )
    plan = lookup_join(samples, blocks, ["source_no", "block"], "left", spread_by="key")
    columns = ["key", "key.doc_id", "source", "size", "n_rows", "source_size", "target"]
    return plan.select(*columns, "epoch", "shard"), n_shards


def _source_sizes(documents: DataFrame) -> DataFrame:
    sizes = save(documents.groupBy("origin").agg(*sum_columns(source_size="extent")))
    if sizes.count() > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; merge the small ones first"
        )
    return sizes.select("*", "origin.source")


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` and ``quota`` by weighted water-filling, capped at its supply.

    Sources are exhausted in order of supply per unit weight. Treating any prefix of that order as
    exhausted gives a lower bound on the fill level, and the largest such bound is the true level.
    """
    weighted = sources.withColumns(
        {
            "source_no": F.row_number().over(Window.orderBy("source")),
            "weight": F.greatest(config.weight.cast("double"), F.lit(0.0)),
        }
    ).selectExpr("*", f"if(weight > 0, source_size * {config.max_epochs}, 0) AS supply")
    window_prefix = "ORDER BY try_divide(supply, weight), source_no ROWS BETWEEN"
    fill_level = f"""try_divide(
        {config.share}d * sum(source_size) OVER ()
            - coalesce(sum(supply) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0),
        sum(weight) OVER ()
            - coalesce(sum(weight) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0))"""
    return (
        weighted.selectExpr("*", f"{fill_level} AS level")
        .selectExpr("*", "least(double(supply), weight * max(level) OVER ()) AS target")
        .selectExpr("*", f"ceil(target / {config.block_words}) AS quota")
        .drop("weight", "supply", "level")
    )


def _with_start_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, each document's word offset in its source's random order.

    The prefix sum is partitioned into stripes to avoid sorting an entire source in one task.
    """
    stripe_keys = ["source_no", "stripe"]
    hashed = documents.selectExpr("*", f"xxhash64({seed}, key) AS draw")
    hashed = hashed.selectExpr("*", f"pmod(draw, {_STRIPES}) AS stripe")
    stripe_offsets = (
        hashed.groupBy(*stripe_keys)
        .agg(*sum_columns("extent"))
        .selectExpr(
            *stripe_keys,
            f"sum(extent) {over(['source_no'], ['stripe'])} - extent AS before",
        )
    )
    local_offset = f"sum(extent) {over(stripe_keys, ['draw', 'key'], 'ROWS UNBOUNDED PRECEDING')} - extent"
    return hashed.join(hint_shuffle_join(stripe_offsets), stripe_keys).selectExpr(
        "*", f"before + {local_offset} AS start"
    )
