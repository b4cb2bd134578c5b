"""Detect benchmark questions in a corpus, even when their numbers, names and units have been changed.

Documents and benchmark items are normalized to *templates*: lowercase words without punctuation, with numbers,
names and units replaced by typed placeholders (*slots*). Sliding windows over the templates are hashed and
joined. Windows that match an item at the same document offset form an *alignment*, whose slots must be consistent:
a value repeated in the item must always have the same replacement, and distinct names must stay distinct.

This module uses only built-in Spark functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.batches import select_id_and_text, sanitize_utf8
from snapdiff.llm.documents import DOCUMENT_KEY, document_key, exclude_documents
from snapdiff.operators.sizing import fits_broadcast
from snapdiff.operators.skew import lookup_join
from snapdiff.sources.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of time, length, mass, volume, currency, etc. Each also matches with a trailing "s".
UNIT_WORDS = """
    second minute hour day week month year
    mm cm km millimeter centimeter meter metre kilometer kilometre inch inches foot feet ft yard mile mph
    mg kg gram kilogram ounce oz pound lb ton tonne
    ml milliliter liter litre cup pint quart gallon
    cent dollar euro yen rupee
    percent degree watt volt joule calorie byte
""".split()
# Pronouns can change when a name does. They share one placeholder and are not checked for consistency.
PRONOUNS = "he him his himself she her hers herself".split()
# Words commonly capitalized at the start of a sentence, which are excluded from name detection.
SENTENCE_OPENERS = """
    after an and are as at before but by calculate can did do does each every find for from given how if in is it let
    of on so suppose that the then there these they this to we what when where which who why with you
""".split()
# A window with fewer non-placeholder words is too generic and must match verbatim.
MIN_FIXED_WORDS = 4

# A token is one Chinese or Japanese character, a run of other letters, or a number.
_CJK_RANGES = r"\u3040-\u30FF\u4E00-\u9FFF"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]+|\p{{N}}+(?:[.,]\p{{N}}+){{0,8}}|[{_CJK_RANGES}]"
# Windows per block. Long texts are split into overlapping blocks to keep rows small.
_BLOCK_SIZE = 256
# Maximum number of 64-bit rows in the bitmap prefilter used when the benchmark is too large to broadcast.
_PREFILTER_ROWS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.5,
) -> DataFrame:
    """Report which items of ``benchmark`` (``item_id``, ``text``) each document contains.

    A document contains an item if matching windows cover at least ``min_tokens`` or ``min_share`` of its tokens.
    In an inconsistent alignment, only verbatim windows count. An item shorter than ``window`` is treated as a
    single window; an empty item or one with fewer than ``MIN_FIXED_WORDS`` tokens never matches.

    Returns one row per input row: ``doc_id``, ``contaminated``, the sorted ``item_ids``, the maximum
    ``matched_share`` across items, and ``reparameterised`` (whether any match changed a slot value).
    Each row is evaluated on its full text without truncation, even if its id is null or duplicated. Null or empty
    texts are never flagged. Duplicate items count once; items with a null id count but are not listed. Other
    columns are ignored. Empty ``docs`` yields an empty result, and an empty ``benchmark`` flags no documents.
    """
    matches_by_doc = _find_matches(
        docs, benchmark, window, min_tokens, min_share
    ).groupBy(DOCUMENT_KEY)
    match_summary = matches_by_doc.agg(
        F.sort_array(F.collect_set("item.item_id")).alias("item_ids"),
        F.max("matched_share").alias("matched_share"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    return lookup_join(
        materialize(docs.select(document_key())), match_summary, [DOCUMENT_KEY]
    ).select(
        F.col(DOCUMENT_KEY)["doc_id"].alias("doc_id"),
        F.isnotnull("item_ids").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("matched_share", F.lit(0.0)).alias("matched_share"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.5,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    return exclude_documents(
        docs, _find_matches(docs, benchmark, window, min_tokens, min_share)
    )


def tokenize(text: Column) -> Column:
    """Split text into word and number tokens. Sharp s is expanded to "ss" to match its uppercase form."""
    return F.regexp_extract_all(
        F.replace(text, F.lit("ß"), F.lit("ss")), F.lit(_TOKEN_PATTERN), 0
    )


def normalize_token(token: Column, with_names: bool = True) -> Column:
    """Map a token to its template form: a placeholder or the lowercased word."""
    word = F.lower(token)
    placeholders = {
        NUMBER: NUMBER_WORDS,
        UNIT: [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)],
        PRONOUN: PRONOUNS,
    }
    slot_type = F.coalesce(
        *(
            F.when(word.isin(words), placeholder)
            for placeholder, words in placeholders.items()
        )
    )
    is_name = (
        F.lit(with_names) & token.rlike(r"^\p{Lu}\p{Ll}") & ~word.isin(SENTENCE_OPENERS)
    )
    # Fast path: most tokens are in no word list and start with a lowercase ASCII letter, so they skip the regexes.
    return (
        F.when(
            word.isin([entry for words in placeholders.values() for entry in words]),
            slot_type,
        )
        .when((token >= "a") & (token < "{"), word)
        .when(is_name, NAME)
        .when(token.rlike(r"^\p{N}"), NUMBER)
        .otherwise(word)
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_tokens: int,
    min_share: float,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark ``item``."""
    if window < MIN_FIXED_WORDS:
        raise ValueError(f"the window must have at least {MIN_FIXED_WORDS} tokens")
    index = materialize(_build_benchmark_index(benchmark, window))
    widths = sorted(row.width for row in index.select("width").distinct().collect())
    hits = _join_on_window_hash(
        _build_document_windows(docs, widths or [window]), index
    )

    hits = hits.withColumn("found", F.transform("found", lambda token: F.lower(token)))
    fixed_words_match = F.forall(
        F.arrays_zip("template", "own", "found"),
        lambda x: _is_placeholder(x["template"]) | (x["own"] == x["found"]),
    )
    hits = hits.withColumn("verbatim", F.col("own") == F.col("found"))
    return _compute_coverage(
        hits.filter(F.col("verbatim") | F.col("telling") & fixed_words_match)
    ).filter((F.col("matched") >= min_tokens) | (F.col("matched_share") >= min_share))


def _build_benchmark_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Index each item's windows with and without name slots, as names are undetectable in single-case text."""
    items = benchmark.select(
        "item_id", tokenize(sanitize_utf8()).alias("tokens")
    ).distinct()
    num_tokens = F.size("tokens")
    templates = F.array(
        F.transform("tokens", lambda token: normalize_token(token)),
        F.transform("tokens", lambda token: normalize_token(token, with_names=False)),
    )
    items = items.filter(num_tokens >= MIN_FIXED_WORDS).select(
        F.struct(
            "item_id", F.xxhash64("tokens").alias("text_hash"), num_tokens.alias("size")
        ).alias("item"),
        F.transform("tokens", lambda token: F.lower(token)).alias("own"),
        F.least(num_tokens, F.lit(window)).alias("width"),
        F.explode(templates).alias("template"),
    )
    starts = items.withColumn(
        "item_start",
        F.explode(F.sequence(F.lit(1), F.col("item.size") - F.col("width") + 1)),
    )
    windows = starts.withColumns(
        {name: F.slice(name, "item_start", "width") for name in ("template", "own")}
    )
    return windows.distinct().withColumns(
        {
            "hash": F.xxhash64(F.transform("template", lambda word: F.xxhash64(word))),
            "telling": F.size(F.filter("template", lambda word: ~_is_placeholder(word)))
            >= MIN_FIXED_WORDS,
        }
    )


def _build_document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Generate sliding windows of each width, with their ``start``, template ``hash`` and raw tokens (``found``)."""
    tokenized = select_id_and_text(docs).select(
        document_key(), tokenize(F.col("text")).alias("tokens")
    )
    blocks = F.transform(
        F.sequence(F.lit(0), F.array_size("tokens"), F.lit(_BLOCK_SIZE)),
        lambda i: F.struct(
            i.alias("skipped"),
            F.slice("tokens", i + 1, _BLOCK_SIZE + widths[-1] - 1).alias("tokens"),
        ),
    )
    templates = tokenized.select(DOCUMENT_KEY, F.inline(blocks)).withColumn(
        "template",
        F.transform("tokens", lambda token: F.xxhash64(normalize_token(token))),
    )
    last_start = F.least(F.size("tokens") - F.col("width") + 1, F.lit(_BLOCK_SIZE))
    windows = templates.withColumn("width", F.explode(F.lit(widths))).withColumn(
        "start", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
    )
    return windows.select(
        DOCUMENT_KEY,
        (F.col("skipped") + F.col("start")).alias("start"),
        F.xxhash64(F.slice("template", "start", "width")).alias("hash"),
        F.slice("tokens", "start", "width").alias("found"),
    )


def _join_on_window_hash(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Broadcast join the index if it fits. Otherwise shuffle only the windows that pass a bitmap prefilter."""
    if fits_broadcast(index):
        return windows.join(F.broadcast(index), "hash")
    row = F.pmod(F.shiftright("hash", 6), _PREFILTER_ROWS).alias("row")
    bit = F.expr("shiftleft(1L, int(hash & 63))")
    bitmap = F.broadcast(index.groupBy(row).agg(F.bit_or(bit).alias("bits")))
    candidates = (
        windows.select("*", row)
        .join(bitmap, "row")
        .filter(bit.bitwiseAND(F.col("bits")) != 0)
    )
    index_by_hash = index.groupBy("hash").agg(
        F.collect_list(F.struct(*index.drop("hash").columns)).alias("entries")
    )
    hits = lookup_join(
        materialize(candidates.select(*windows.columns)),
        index_by_hash,
        ["hash"],
        "inner",
    )
    return hits.select(*windows.columns, F.inline("entries"))


def _compute_coverage(hits: DataFrame) -> DataFrame:
    """Count covered tokens per document and item. Inconsistent alignments contribute only verbatim windows."""
    slots = F.filter(
        F.arrays_zip("template", "own", "found"),
        lambda x: x["template"].isin(NUMBER, NAME, UNIT),
    )
    alignments = hits.groupBy(
        DOCUMENT_KEY, "item", F.col("start") - F.col("item_start")
    ).agg(
        F.collect_set(F.struct("item_start", "width", "verbatim")).alias("windows"),
        F.flatten(F.collect_set(slots)).alias("slots"),
    )
    flagged = alignments.withColumn(
        "consistent", _is_consistent_alignment(F.col("slots"))
    )
    valid_hits = flagged.select(
        DOCUMENT_KEY, "item", "consistent", F.inline("windows")
    ).filter("consistent OR verbatim")
    covered_positions = F.collect_set(
        F.sequence("item_start", F.col("item_start") + F.col("width") - 1)
    )
    coverage = valid_hits.groupBy(DOCUMENT_KEY, "item").agg(
        F.size(F.array_distinct(F.flatten(covered_positions))).alias("matched"),
        F.bool_or(~F.col("verbatim")).alias("reparameterised"),
    )
    return coverage.withColumn("matched_share", F.col("matched") / F.col("item.size"))


def _is_consistent_alignment(slots: Column) -> Column:
    """Check that each item value has one replacement and distinct names stay distinct, ignoring unit plurals."""

    def count_distinct(slot_array: Column, *fields: str) -> Column:
        def normalize(slot: Column, field: str) -> Column:
            return F.when(
                slot["template"] == UNIT, F.rtrim(slot[field], F.lit("s"))
            ).otherwise(slot[field])

        return F.size(
            F.array_distinct(
                F.transform(
                    slot_array, lambda x: F.array(*(normalize(x, f) for f in fields))
                )
            )
        )

    name_slots = F.filter(slots, lambda slot: slot["template"] == NAME)
    has_single_replacement = count_distinct(slots, "own") == count_distinct(
        slots, "own", "found"
    )
    return has_single_replacement & (
        count_distinct(name_slots, "own") == count_distinct(name_slots, "found")
    )


def _is_placeholder(word: Column) -> Column:
    return word.startswith("<")
