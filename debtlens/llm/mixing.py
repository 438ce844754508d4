"""Mix sources to target weights, truncating each at its exact word budget.

Each document gets a pseudorandom hash key. A source whose budget exceeds its size is upsampled in
whole epochs; prefix sums of document sizes in key order then locate the document and word at which
the last epoch ends. The plan has one row per source, so applying it requires no sorting of text.

A null source is treated like any other. Sources without a positive weight and texts without words
contribute nothing. Ids may be null. Duplicate rows count separately; if the cutoff falls on them,
they split the remaining budget equally, and the source may fall short of its budget by fewer words
than there are such rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.llm.corpus import WORD_PATTERN, materialise, select_texts, with_text
from debtlens.llm.prefix_sums import with_offsets
from debtlens.operators.joins import balanced_join


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, ordering sources by code point, nulls last."""
    sources = materialise(
        docs.select("source", F.lit(1).alias("one")).distinct(), "sources"
    )
    ranked = with_offsets(sources, [F.asc_nulls_last("source")], "one")
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source", weights[F.col("offset") % len(weight_cycle)].alias("weight")
    )


class SourceMixture:
    """A mixture of `docs` with `scale` times their word count, split by `weights` (source, weight).

    Each source is capped at `max_epochs` times its size; any excess budget is redistributed to the
    other sources by weight. `seed` determines which documents are sampled for the last epoch.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        scale: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
    ):
        if scale < 0 or max_epochs < 0:
            raise ValueError("scale and max_epochs cannot be negative")
        self._docs = docs
        text = F.coalesce("text", F.lit(""))
        sampling_key = F.xxhash64(
            F.lit(seed), F.col("doc_id").cast("long"), text
        ).alias("draw")
        self._keys = [_source_key(), sampling_key]
        sizes = (
            select_texts(docs, *self._keys)
            .withColumn("size", _size(F.col("text")))
            .drop("text")
        )
        self._sizes = materialise(sizes, "sizes")
        self.plan = materialise(
            _build_sampling_plan(self._sizes, weights, scale, max_epochs), "mix-plan"
        )

    def allocation(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, source `target` and words `taken`."""
        return balanced_join(self._sizes, self.plan, ["source_key"], "draw").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            """epochs * size + CASE
                WHEN draw < cut_draw THEN size WHEN draw = cut_draw THEN least(size, cut_words)
                ELSE 0 END AS taken""",
        )

    def documents(self) -> DataFrame:
        """Return each row once per epoch that includes it, truncating the copy at the cutoff."""
        keyed_docs = self._docs.select(F.struct("*").alias("row"), *self._keys)
        keyed_docs = keyed_docs.where(F.col("row.text").rlike(WORD_PATTERN))
        copies = balanced_join(
            keyed_docs, self.plan, ["source_key"], "draw"
        ).selectExpr(
            "row",
            "cut_words",
            """explode(concat(
                array_repeat(false, int(epochs + IF(draw < cut_draw, 1, 0))),
                array_repeat(true, IF(draw = cut_draw AND cut_words > 0, 1, 0)))) AS is_cut""",
        )
        spaced_words = F.regexp_extract_all(
            "row.text", F.lit(rf"\G\s*+{WORD_PATTERN}"), 0
        )
        truncated_text = F.array_join(
            F.slice(spaced_words, 1, F.col("cut_words").cast("int")), ""
        )
        text = F.when(F.col("is_cut"), truncated_text).otherwise(F.col("row.text"))
        return copies.select(with_text(self._docs, text)).select("row.*")


def _size(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias(
        "source_key"
    )


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    key_totals = sizes.groupBy("source_key", "draw").agg(
        F.sum("size").alias("words"), F.count("*").alias("copies")
    )
    key_totals = with_offsets(key_totals, ["source_key", "draw"], "words")
    sources = key_totals.groupBy("source_key").agg(
        F.sum("words").alias("source_size"), F.min("offset").alias("source_offset")
    )
    weights = weights.where(F.col("weight").between(0, 1e300))
    weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialise(
        sources.join(weights, "source_key", "left").fillna(0, "weight"), "sources"
    )

    max_words = F.col("source_size") * float(max_epochs)
    target = F.least(
        max_words, F.col("weight") * _solve_words_per_weight(sources, max_words, scale)
    )
    budgets = sources.withColumn("target", target).selectExpr(
        "source_key",
        "source_size",
        "target",
        "floor(target) DIV greatest(source_size, 1) AS epochs",
        "source_offset + floor(target) % greatest(source_size, 1) AS cut",
    )
    cutoffs = (
        balanced_join(
            key_totals, budgets.select("source_key", "cut"), ["source_key"], "draw"
        )
        .where("offset <= cut AND cut < offset + words")
        .selectExpr(
            "source_key", "draw AS cut_draw", "(cut - offset) DIV copies AS cut_words"
        )
    )
    return budgets.drop("cut").join(cutoffs, "source_key", "left")


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, scale: float
) -> float:
    """Solve for words per unit weight by water-filling: uncapped sources absorb the remainder."""
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        estimate = (
            (scale * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = estimate
