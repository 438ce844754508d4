"""Detect credentials in text, including those made up of several nearby matches.

Strong matches are always reported. Weak matches, such as a user name, a short password or an
address, are reported only if a complementary match occurs nearby in the same paragraph.
Texts are read once, only match positions are shuffled, and secret values are never written out.
The whole scan runs in the JVM.

Rows are scanned independently, so null and duplicate ids are preserved. A null or empty text has
no spans.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.llm.corpus import materialise, select_texts


@dataclass(frozen=True)
class Detector:
    """A regex rule that finds the leftmost, non-overlapping matches of `pattern`.

    `pattern` must not match an empty string. `role` is secret, identifier, endpoint or boundary
    (the end of a scope). A match is dropped unless the length of its capture `group` is in
    `lengths`.
    """

    kind: str
    role: str
    pattern: str
    weak: bool = True
    group: int = 0
    lengths: range = range(1, 2**31)


_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"
_ACCOUNT_PATTERN = rf"(?i)(?:user(?:_?name)?|login|(?:client|account|key|app)_?id){_ASSIGNMENT_OPERATOR_PATTERN}[\w.@+-]{{3,}}"
_ENDPOINT_PATTERN = (
    rf"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{{1,15}}+://[^\s"'<>]*[\w/]"""
    rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR_PATTERN}[\w.:/-]*[\w/])"
)
# 20 to 128 Base64 characters with at least one digit, one lowercase and one uppercase letter.
_OPAQUE_KEY_PATTERN = (
    r"(?<![\w+/-])(?=[\w+/-]{20,128}+(?![\w+/-]))"
    r"(?=[\w+/-]*\d)(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])(?<![.:])[\w+/-]++={0,2}"
)

DETECTORS = (
    Detector(
        "assign",
        "secret",
        _ASSIGNMENT_PATTERN,
        weak=False,
        group=2,
        lengths=range(12, 2**31),
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{14,}", weak=False),
    Detector("hex", "secret", "[0-9a-f]{16,}", weak=False),
    Detector("url_login", "secret", r"://[^\s:/@]++:[^\s/@]++@", weak=False),
    Detector(
        "short_password", "secret", _ASSIGNMENT_PATTERN, group=2, lengths=range(4, 12)
    ),
    Detector("opaque_key", "secret", _OPAQUE_KEY_PATTERN),
    Detector("account", "identifier", _ACCOUNT_PATTERN),
    Detector("address", "endpoint", _ENDPOINT_PATTERN),
    Detector("blank_line", "boundary", r"\n[\x20\t\r]*+\n"),
)
_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"


def find_secrets(
    docs: DataFrame, max_gap: int = 200, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return the `doc_id` and the detected credential `spans` (kind, start, end) for each row.

    Spans are sorted by start, then by detector order. Positions are zero-based code point offsets,
    and `end` is exclusive. A weak secret requires an identifier or endpoint within `max_gap`
    characters in the same scope; a weak identifier or endpoint likewise requires a secret.
    """
    if max_gap < 1:
        raise ValueError("reach must be positive")
    scanned = materialise(_scan(docs, detectors), "secret-scan")
    matches = materialise(_locate_matches(scanned, detectors), "secret-parts")
    findings = matches.where("NOT weak").unionByName(
        _find_corroborated_matches(matches, max_gap)
    )
    ordered = F.sort_array(F.collect_list(F.struct("start", "detector", "end", "kind")))
    spans = F.transform(
        ordered, lambda span: F.struct(span["kind"], span["start"], span["end"])
    )
    spans_by_row = findings.groupBy("row_id").agg(
        spans.cast(_SPANS_TYPE).alias("spans")
    )
    return scanned.join(spans_by_row, "row_id", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    )


def _scan(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Run every distinct pattern and collect each row's matches in `steps`.

    `row_id` is stable only after the result is materialised.
    """
    patterns = list(dict.fromkeys(detector.pattern for detector in detectors))
    matched = select_texts(docs).withColumns(
        {
            f"matches_{i}": F.regexp_extract_all("text", F.lit(pattern), 0)
            for i, pattern in enumerate(patterns)
        }
    )
    match_arrays = [
        _extract_relative_matches(i, pattern, detectors)
        for i, pattern in enumerate(patterns)
    ]
    scanned = matched.select("doc_id", F.concat(*match_arrays).alias("steps"))
    return scanned.withColumn("row_id", F.monotonically_increasing_id())


def _extract_relative_matches(
    pattern_idx: int, pattern: str, detectors: Sequence[Detector]
) -> Column:
    """Return the preceding gap, length and accepting detector for each match of a pattern."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        detector_cases = [
            F.when(
                F.length(
                    F.regexp_extract(match, pattern, detector.group)
                    if detector.group
                    else match
                ).between(detector.lengths[0], detector.lengths[-1]),
                detector_idx,
            )
            for detector_idx, detector in enumerate(detectors)
            if detector.pattern == pattern
        ]
        return F.struct(
            F.lit(pattern_idx).alias("scan"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            F.coalesce(*detector_cases).alias("detector"),
        )

    matches = F.col(f"matches_{pattern_idx}")
    gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
    return F.when(
        F.size(matches) > 0, F.zip_with(matches, gaps, build_match_struct)
    ).otherwise(F.array())


def _locate_matches(scanned: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per accepted match, with its absolute `start` and `end` and `scope` index."""
    matches = scanned.select("row_id", F.posexplode("steps")).select(
        "row_id", "pos", "col.*"
    )
    row_window = Window.partitionBy("row_id")
    pattern_window = Window.partitionBy("row_id", "scan").orderBy("pos")
    detector_columns = {
        field: F.lit([getattr(detector, field) for detector in detectors])[
            F.col("detector")
        ]
        for field in ("kind", "role", "weak")
    }
    return (
        matches.repartition("row_id")
        .withColumn("end", F.expr("sum(gap + length)").over(pattern_window))
        .where("detector IS NOT NULL")
        .withColumns({"start": F.expr("end - length"), **detector_columns})
        .withColumn(
            "scope",
            F.expr("count_if(role = 'boundary')").over(row_window.orderBy("start")),
        )
        .where("role != 'boundary'")
        .select("row_id", "scope", "start", "end", "detector", *detector_columns)
    )


def _find_corroborated_matches(matches: DataFrame, max_gap: int) -> DataFrame:
    """Return the weak matches that have a complementary match nearby.

    The interval join is binned to keep its cost linear.
    """
    weak_matches = matches.where("weak").selectExpr(
        "*", f"explode(sequence(start DIV {max_gap} - 1, end DIV {max_gap} + 1)) AS bin"
    )
    candidates = matches.selectExpr(
        "*", f"explode(sequence(start DIV {max_gap}, end DIV {max_gap})) AS bin"
    )
    join_condition = F.expr(
        f"""own.row_id = near.row_id AND own.scope = near.scope AND own.bin = near.bin
        AND (own.role = 'secret') = (near.role != 'secret')
        AND near.start <= own.end + {max_gap} AND own.start <= near.end + {max_gap}"""
    )
    return (
        weak_matches.alias("own")
        .join(candidates.alias("near"), join_condition, "semi")
        .drop("bin")
        .distinct()
    )
