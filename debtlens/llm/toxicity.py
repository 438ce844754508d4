"""Score toxicity from exact and fuzzy lexicon hits, each weighted by its context.

The words around a hit indicate whether it targets someone or is only quoted or discussed. A logistic
model converts a text's abusive, misspelled and quoted hits into a probability. Optional labels
extend the lexicon to the corpus' languages, allowlist harmless words that resemble its terms, and
fit the weights; without labels the built-in terms and weights apply.

Each row is scored independently, so null and duplicate ids pass through. A null or empty text is
scored as having no hits.
"""

import heapq
import re
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debtlens.llm.arrays import lengths_to_offsets, distinct
from debtlens.llm.batches import Columns, batch_to_columns, map_slices, apply_text_udf
from debtlens.llm.corpus import sample_labelled_docs, materialise, select_texts
from debtlens.llm.lexicon import MAX_TERM_LENGTH, NO_MATCH, STEM_WILDCARD, Lexicon
from debtlens.llm.logistic import fit_logistic, sigmoid
from debtlens.llm.words import TokenizedTexts
from debtlens.operators.joins import skew_join

# English words that are insults in almost any context.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dickhead",
    "dimwit",
    "dumbass",
    "halfwit",
    "idiot",
    "imbecile",
    "jackass",
    "lowlife",
    "moron",
    "motherfucker",
    "nitwit",
    "scumbag",
    "shithead",
)
FEATURES = ("abusive", "misspelled", "quoted", "kilowords")
# Prior weights: the intercept, then the coefficient of log(1 + feature) for each feature.
DEFAULT_WEIGHTS = (-3.0, 6.0, 5.0, 0.5, 0.0)

CONTEXT_WORDS = 10
_REPORTED_SPEECH_PATTERN = (
    r"\b(?:said|says|wrote|writes|called|calling|quot\w+|word|term|slur|insult)s?\b"
)
_SECOND_PERSON_PATTERN = r"\b(?:you|your|yourself|ur)\b"
# Base log odds that a hit is abusive, and adjustments for context cues before and after it.
_ABUSE_LOG_ODDS = 2.0
_CUES_BEFORE = (
    (re.compile(r'(?:(?<![^\s(:])"|[“„«])[^"”»]*$'), -4.0),
    (re.compile(r"(?:^|\n)>[^\n]*$"), -4.0),
    (re.compile(_REPORTED_SPEECH_PATTERN + r"[^.!?\n]*$"), -2.5),
    (re.compile(r"(?:\bnot|\bnever|n't)\W+(?:\w+\W+)?$"), -4.0),
    (re.compile(_SECOND_PERSON_PATTERN + r"[^.!?\n]*$"), 1.5),
)
_CUES_AFTER = (
    (re.compile(r'^[^"“„«]*(?:(?<!\s)"(?!\w)|[”»])'), -2.0),
    (re.compile(r"^[^.!?\n]*" + _REPORTED_SPEECH_PATTERN), -1.5),
    (re.compile(r"^[^.!?\n]*" + _SECOND_PERSON_PATTERN), 0.5),
)

# These characters may mask a letter inside a word, so they are only trimmed from its ends.
_MASK_CHARS = "!$*@"
_SEPARATORS = "".join(char for char in string.punctuation if char not in _MASK_CHARS)
_TRIM_CHARS = _MASK_CHARS + "“”„‘’«»¡¿…–—"

_STEM_LENGTHS = (4, 5, 6)
_FALSE_POSITIVE_COST = (
    9  # One clean document containing a term offsets this many toxic ones.
)
_NOMINATIONS, _EXPLANATIONS = (
    64,
    3,
)  # Per toxic document: max candidate terms, max terms supported.
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression weights: the intercept, then one per item in `FEATURES`."""

    lexicon: Lexicon = Lexicon(INSULTS)
    weights: tuple[float, ...] = DEFAULT_WEIGHTS

    def evaluate(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the `score` and `FEATURES` of each text."""
        words, vocab, vocab_idx = _tokenize_and_index(texts)
        distances = self.lexicon.distances(vocab)[vocab_idx]
        hits = np.flatnonzero(distances != NO_MATCH)
        abuse_probs = sigmoid(
            np.array([_abuse_log_odds(words, hit) for hit in hits.tolist()])
        )
        sum_by_text = partial(np.bincount, words.text_of[hits], minlength=len(texts))
        features = {
            "abusive": sum_by_text(abuse_probs * (distances[hits] == 0)),
            "misspelled": sum_by_text(abuse_probs * (distances[hits] > 0)),
            "quoted": sum_by_text(1 - abuse_probs),
            "kilowords": words.counts / 1000,
        }
        return features | {
            "score": sigmoid(_build_design_matrix(features) @ self.weights)
        }


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's `doc_id`, `score` (probability of being toxic) and `FEATURES`."""
    return _score_rows(select_texts(docs), model)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.7
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, without a shuffle."""
    score = apply_text_udf(docs, lambda texts: model.evaluate(texts)["score"])
    return docs.where(score < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = INSULTS,
    max_training_rows: int = 20_000,
    min_support: int = 4,
) -> ToxicityModel:
    """Fit a model to `labels` (doc_id, label; 1 is toxic) on at most `max_training_rows` documents.

    A word or stem supplements `known_terms` if at least `min_support` toxic documents support it.
    """
    sample = sample_labelled_docs(docs, labels, max_training_rows)
    term_counts = (
        _explode_terms(sample)
        .groupBy("term")
        .agg(
            F.expr("count_if(label = 1) AS toxic"),
            F.expr("count_if(label = 0) AS clean"),
        )
    )
    term_counts = materialise(term_counts.where("toxic + clean > 1"), "term-counts")
    terms = [
        *known_terms,
        *_select_discriminative_terms(
            sample.where("label = 1"), term_counts, min_support
        ),
    ]
    lexicon = Lexicon(terms, _find_harmless_neighbours(term_counts, Lexicon(terms)))

    table = _score_rows(sample, ToxicityModel(lexicon)).toArrow().sort_by("doc_id")
    targets = table["label"].to_numpy()
    if len(np.unique(targets)) < 2:
        return ToxicityModel(lexicon)
    design_matrix = _build_design_matrix(
        {name: table[name].to_numpy() for name in FEATURES}
    )
    weights = fit_logistic(
        design_matrix, targets, np.array(DEFAULT_WEIGHTS), _RIDGE_PENALTY
    )
    return ToxicityModel(lexicon, tuple(weights.tolist()))


def _score_rows(df: DataFrame, model: ToxicityModel) -> DataFrame:
    score_fields = ", ".join(f"{name} DOUBLE" for name in ("score", *FEATURES))
    schema = f"{df.drop('text').schema.toDDL()}, {score_fields}"
    return map_slices(
        df,
        lambda batch: batch_to_columns(batch) | model.evaluate(batch["text"]),
        schema,
    )


def _build_design_matrix(features: dict[str, np.ndarray]) -> np.ndarray:
    log_features = np.log1p(np.column_stack([features[name] for name in FEATURES]))
    return np.column_stack([np.ones(len(log_features)), log_features])


def _tokenize_and_index(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array, np.ndarray]:
    """Return the tokenized texts, their trimmed vocabulary, and each word's vocabulary index."""
    words = TokenizedTexts(texts, lower=True, separators=_SEPARATORS)
    unique_idx, vocab_idx = distinct(words.hashes)
    return words, pc.utf8_trim(words.strings(unique_idx), _TRIM_CHARS), vocab_idx


def _abuse_log_odds(words: TokenizedTexts, hit: int) -> float:
    text_idx = words.text_of[hit]
    first = hit - CONTEXT_WORDS
    last = hit + CONTEXT_WORDS
    start = (
        words.ends[first - 1]
        if first > words.bounds[text_idx]
        else words.text_starts[text_idx]
    )
    has_next_word = last + 1 < words.bounds[text_idx + 1]
    end = words.starts[last + 1] if has_next_word else words.text_starts[text_idx + 1]
    left_context = words.data[start : words.starts[hit]].decode() + _get_leading_quote(
        words, hit
    )
    right_context = words.data[words.starts[hit] : end].decode().lstrip("“„«")
    cue_weights = [
        weight for pattern, weight in _CUES_BEFORE if pattern.search(left_context)
    ]
    cue_weights += [
        weight for pattern, weight in _CUES_AFTER if pattern.search(right_context)
    ]
    return _ABUSE_LOG_ODDS + sum(cue_weights)


def _get_leading_quote(words: TokenizedTexts, hit: int) -> str:
    """Return the word's opening typographic quote, if any; these quotes are not separators."""
    first_char = words.data[words.starts[hit] : words.ends[hit]].decode()[0]
    return first_char if first_char in "“„«" else ""


def _explode_terms(sample: DataFrame) -> DataFrame:
    """Return one row per document and distinct `term` (word or stem) that would match it."""

    def extract_vocabularies(batch: pa.RecordBatch) -> Columns:
        words, vocab, vocab_idx = _tokenize_and_index(batch["text"])
        unique_idx, _ = distinct(words.text_of * len(vocab) + vocab_idx)
        bounds = lengths_to_offsets(
            np.bincount(words.text_of[unique_idx], minlength=batch.num_rows)
        )
        doc_words = pa.ListArray.from_arrays(bounds, vocab.take(vocab_idx[unique_idx]))
        return batch_to_columns(batch) | {"words": doc_words}

    stem_exprs = ", ".join(
        f"transform(filter(words, w -> length(w) >= {n}), w -> left(w, {n}) || '{STEM_WILDCARD}')"
        for n in _STEM_LENGTHS
    )
    words_expr = f"filter(words, w -> length(w) BETWEEN 1 AND {MAX_TERM_LENGTH})"
    vocabularies = map_slices(
        sample, extract_vocabularies, "doc_id BIGINT, label INT, words ARRAY<STRING>"
    )
    terms = vocabularies.withColumn(
        "terms", F.expr(f"array_distinct(concat({words_expr}, {stem_exprs}))")
    )
    return terms.select(
        "doc_id", "label", F.explode_outer("terms").alias("term")
    ).dropna()


def _select_discriminative_terms(
    toxic_docs: DataFrame, term_counts: DataFrame, min_support: int
) -> list[str]:
    """Greedily select the terms that cover the most toxic documents and the fewest clean ones.

    Each document counts towards only a few terms. Otherwise every rare word in a heavily
    duplicated toxic text would be learned as an insult.
    """
    gain = F.col("toxic") - _FALSE_POSITIVE_COST * F.col("clean")
    rank_window = Window.partitionBy("doc_id").orderBy(gain.desc(), "term")
    occurrences = materialise(_explode_terms(toxic_docs), "toxic-terms")
    candidates = (
        skew_join(occurrences, term_counts.where(gain >= min_support), "term")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= _NOMINATIONS)
        .select("term", "clean", "doc_id")
        .toArrow()
        .group_by(["term", "clean"])
        .aggregate([("doc_id", "list")])
    )
    # Break ties by preferring whole words, then longer stems.
    heap = [
        (
            -len(row["doc_id_list"]),
            row["term"].endswith(STEM_WILDCARD),
            -len(row["term"]),
            row["term"],
            row,
        )
        for row in candidates.to_pylist()
    ]
    heapq.heapify(heap)
    selected: list[str] = []
    cover_counts: Counter[int] = Counter()
    while heap:
        neg_gain_bound, *tiebreakers, term, row = heapq.heappop(heap)
        support = sum(
            cover_counts[doc_id] < _EXPLANATIONS for doc_id in row["doc_id_list"]
        )
        marginal_gain = support - _FALSE_POSITIVE_COST * row["clean"]
        if marginal_gain < min_support:
            continue
        if marginal_gain < -neg_gain_bound:
            heapq.heappush(heap, (-marginal_gain, *tiebreakers, term, row))
        elif not any(
            _stem_matches(term, other) or _stem_matches(other, term)
            for other in selected
        ):
            selected.append(term)
            cover_counts.update(row["doc_id_list"])
    return selected


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith(STEM_WILDCARD) and term.startswith(
        stem.removesuffix(STEM_WILDCARD)
    )


def _find_harmless_neighbours(term_counts: DataFrame, lexicon: Lexicon) -> list[str]:
    """Return words that fuzzy-match a lexicon term but appear in multiple clean documents.

    Words seen only once remain hits, so the weights reflect the false positive rate of new words.
    """

    def filter_fuzzy_matches(batch: pa.RecordBatch) -> Columns:
        distances = lexicon.distances(batch["term"])
        return batch_to_columns(batch.filter((distances > 0) & (distances < NO_MATCH)))

    clean_words = term_counts.where(
        (F.col("clean") > 1) & ~F.col("term").endswith(STEM_WILDCARD)
    ).select("term")
    return (
        map_slices(clean_words, filter_fuzzy_matches, "term STRING")
        .toArrow()["term"]
        .to_pylist()
    )
