"""Secret scanning: fixed patterns, and character models that tell random strings from identifiers.

Two first-order Markov models over characters, one of random strings and one
of ordinary identifiers, give each long token a log-likelihood ratio. Tokens
that look random are reported beside the matches of the fixed patterns.
Everything runs as Spark expressions.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind, pattern, the group whose length counts, and its least length.
BASE_PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
RANDOM_KIND = "random"

# Tokens long enough to be judged by the character models.
TOKEN_LENGTH = 20
TOKEN_PATTERN = rf"[A-Za-z0-9+/_-]{{{TOKEN_LENGTH},}}"

ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Which characters are lower case, upper case, digits, and each of the signs.
KINDS = np.eye(7)[np.repeat(np.arange(7), [26, 26, 10, 1, 1, 1, 1])]
SPAN_TYPE = "struct<start:long,place:int,end:long,kind:string>"
# Items walked with one state, and characters in a block of a text that is put together anew.
PART_SIZE = 256
BLOCK_SIZE = 256
# Mean log-likelihood ratio per character pair from which a token counts as random.
THRESHOLD = 0.75


def random_strings(spark: SparkSession, count: int = 20_000) -> DataFrame:
    """Labelled examples of random strings: hashes of a counter in the encodings that keys come in."""
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    hexadecimal = F.sha2(F.col("id").cast("string"), 224)
    encoded = F.base64(digest)
    value = F.when(F.col("id") % 4 == 0, F.lower(hexadecimal)).when(F.col("id") % 4 == 1, F.translate(encoded, "+/", "-_")).otherwise(encoded)
    return spark.range(count).select(F.rtrim(value, F.lit("=")).alias("token"), F.lit(True).alias("random"))


def ordinary_words(documents: DataFrame, sample_documents: int = 2_000, length: int = 6) -> DataFrame:
    """Labelled examples of ordinary identifiers: the tokens of at most ``sample_documents`` texts.

    The texts are those with the smallest hashes of ``doc_id``, so that the
    model is the same on every run; rows without one are not sampled. The ids
    are chosen first, and only their texts are fetched. Only the training reads
    this sample. Matches of the fixed patterns are left out.
    """
    ids = documents.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    # At most ``sample_documents`` ids are broadcast; rows that share one count once.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.max("text").alias("text"))
    text = F.coalesce("text", F.lit(""))
    for _, pattern, _, _ in BASE_PATTERNS:
        text = F.regexp_replace(text, F.lit(pattern), F.lit(" "))
    words = F.explode(F.regexp_extract_all(text, F.lit(rf"(?<![\w+/-])[A-Za-z0-9+/_-]{{{length},}}(?![\w+/-])"), F.lit(0)))
    return sample.select(words.alias("token"), F.lit(False).alias("random"))


def compound_names(words: DataFrame) -> DataFrame:
    """Labelled examples of paths, file names, and names with numbers and dates, made from the plain words among ``words``.

    A corpus may hold few of these, or none in the sample, and they must not
    look random for their digits and separators alone.
    """
    word, title = F.lower("token"), F.initcap("token")
    number = F.pmod(F.xxhash64("token", F.lit("number")), F.lit(100_000))
    day = F.date_add(F.lit("1990-01-01").cast("date"), (number % 15_000).cast("int"))
    forms = F.array(
        F.concat_ws("/", F.lit(""), word, word, word),
        F.concat_ws("/", title, title, title),
        F.concat_ws("/", F.lit(""), word, F.date_format(day, "yyyy/MM/dd"), F.concat_ws("-", word, word)),
        F.concat_ws("_", word, word, F.date_format(day, "yyyy")),
        F.concat_ws("-", word, F.date_format(day, "yyyy-MM-dd"), word),
        F.concat_ws("_", title, F.date_format(day, "yyyyMMdd"), number % 100),
        F.concat(word, title, title, number % 10),
        F.concat_ws("_", F.upper("token"), F.upper("token"), number % 1000),
        F.concat_ws("/", word, F.concat(F.lit("v"), number % 10), F.concat(word, number % 100), number),
        # Ruled lines.
        *(F.repeat(F.lit(sign), F.lit(8)) for sign in "+/_-"),
    )
    return words.where(F.col("token").rlike("^[A-Za-z]+$")).distinct().select(F.explode(forms).alias("token"), F.lit(False).alias("random"))


def train(samples: DataFrame, smoothing: float = 4.0, unseen: float = 0.2) -> np.ndarray:
    """Fit both Markov models to rows of ``token`` and ``random``; return the log ratio of each character pair.

    The driver receives at most one count per pair of characters and label.
    A share ``unseen`` of each model's likelihood knows only kinds of
    characters, so that a few pairs which no example holds don't decide about
    a token.
    """
    characters = samples.where(F.length("token") > 1).select("random", F.split("token", "").alias("characters"))
    following = F.slice("characters", F.lit(2), F.size("characters"))
    pairs = characters.select("random", F.explode(F.zip_with("characters", following, lambda a, b: F.concat(a, b))).alias("pair")).where("pair IS NOT NULL")
    known = pairs.where(F.length(F.translate("pair", ALPHABET, "")) == 0)
    size = len(ALPHABET)
    counts = np.zeros((2, size, size))
    for row in known.groupBy("pair", "random").count().collect():
        counts[int(row["random"]), ALPHABET.index(row["pair"][0]), ALPHABET.index(row["pair"][1])] += row["count"]
    # Pairs that a model has hardly seen count by the kinds of their characters: letters of one
    # case follow each other in names of every language, whichever letters they are.
    frequency = counts.sum(axis=1) + 0.5
    within = frequency / (frequency @ KINDS @ KINDS.T)
    kinds = KINDS.T @ counts @ KINDS + 1
    kinds /= kinds.sum(axis=2, keepdims=True)
    general = (KINDS @ kinds @ KINDS.T) * within[:, None, :]
    paired = (counts + smoothing * general) / (counts.sum(axis=2, keepdims=True) + smoothing)
    likelihood = np.log((1 - unseen) * paired + unseen * general)
    return likelihood[1] - likelihood[0]


def log_ratio(token: Column, model: np.ndarray) -> Column:
    """Mean log-likelihood ratio of the token's character pairs; positive when it looks random."""
    table = F.lit(np.ascontiguousarray(model.reshape(-1)))
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))

    def add(state: Column, place: Column) -> Column:
        spot = (state["before"] - 1) * len(ALPHABET) + place
        total = F.when(state["before"] > 0, state["total"] + F.element_at(table, spot)).otherwise(state["total"])
        return F.struct(place.alias("before"), total.alias("total"))

    start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("total"))
    return F.aggregate(places, start, add, lambda state: state["total"]) / (F.length(token) - 1)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _walk(
    items: Column, start: Column, move: Callable[[Column, Column], Column], emit: Callable[[Column, Column], Column],
    keep: Callable[[Column, Column], Column], kind: str,
) -> Column:
    """``emit(state, item)`` of the items for which ``keep(state, item)`` holds; ``move`` gives the state for the next item.

    Spark copies an aggregate's state at every step. So the items are walked in
    parts, each with a short result, from the states at the parts' beginnings.
    """
    def parts(every: Column) -> Column:
        last = F.greatest(F.ceil(F.size(every) / PART_SIZE) - 1, F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(every, k * PART_SIZE + 1, F.lit(PART_SIZE)))

    def step(state: Column, item: Column) -> Column:
        found = F.concat(state["found"], F.array(emit(state["at"], item)))
        kept = F.coalesce(keep(state["at"], item), F.lit(False))
        return F.struct(move(state["at"], item).alias("at"), F.when(kept, found).otherwise(state["found"]).alias("found"))

    def results(cut: Column) -> Column:
        begins = F.aggregate(cut, F.array(start), lambda so_far, part: F.concat(
            so_far, F.array(F.aggregate(part, F.element_at(so_far, -1), move))))
        none = F.array().cast(f"array<{kind}>")
        return F.flatten(F.zip_with(cut, F.slice(begins, F.lit(1), F.size(cut)), lambda part, at: F.aggregate(
            part, F.struct(at.alias("at"), none.alias("found")), step, lambda state: state["found"])))

    return _let(_let(items, parts), results)


def _located(text: Column, place: int, kind: str, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Spans of the matches for which ``keep`` holds, in characters.

    The pieces between the matches and the matches themselves make up the
    text, so their lengths give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def end(at: Column, s: Column) -> Column:
        return at + s["gap"] + F.coalesce(F.length(s["match"]), F.lit(0))

    def span(at: Column, s: Column) -> Column:
        return F.struct((at + s["gap"]).alias("start"), F.lit(place).alias("place"), end(at, s).alias("end"), F.lit(kind).alias("kind"))

    return _walk(steps, F.lit(0).cast("long"), end, span, lambda _, s: keep(s["match"]), SPAN_TYPE)


def _long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    return lambda match: F.length(F.regexp_extract(match, pattern, group)) >= least


def _clear_of(base: Column, added: Column) -> Column:
    """The added spans that overlap no base span, in one pass over both in order."""
    def with_next(spans: Column) -> Column:
        return F.zip_with(spans, F.slice(spans, F.lit(2), F.size(spans)), lambda a, b: F.struct(a.alias("span"), b.alias("next")))

    def is_base(span: Column) -> Column:
        return span["place"] < len(BASE_PATTERNS)

    def reach(so_far: Column, s: Column) -> Column:
        return F.when(is_base(s["span"]), F.greatest(so_far, s["span"]["end"])).otherwise(so_far)

    def clear(so_far: Column, s: Column) -> Column:
        # Added spans don't overlap each other, so of the later spans only the next one can reach into this one.
        following = F.coalesce(is_base(s["next"]) & (s["next"]["start"] < s["span"]["end"]), F.lit(False))
        return ~is_base(s["span"]) & (so_far <= s["span"]["start"]) & ~following

    both = _let(F.array_sort(F.concat(base, added)), with_next)
    checked = _walk(both, F.lit(0).cast("long"), reach, lambda _, s: s["span"], clear, SPAN_TYPE)
    return F.when((F.size(base) == 0) | (F.size(added) == 0), added).otherwise(checked)


def _scanned(documents: DataFrame, model: np.ndarray, threshold: float, carried: Sequence[str]) -> DataFrame:
    """The ``carried`` columns as one struct, the text, and both kinds of spans."""
    rows = documents.select(F.struct(*carried).alias("carried"), F.coalesce("text", F.lit("")).alias("text"))
    base = [
        _located(F.col("text"), place, kind, pattern, _long_enough(pattern, group, least))
        for place, (kind, pattern, group, least) in enumerate(BASE_PATTERNS)
    ]
    random = _located(F.col("text"), len(BASE_PATTERNS), RANDOM_KIND, TOKEN_PATTERN, lambda token: log_ratio(token, model) >= threshold)
    rows = rows.withColumns({"base_spans": F.array_sort(F.concat(*base)), "added_spans": random})
    return rows.withColumn("added_spans", _clear_of(F.col("base_spans"), F.col("added_spans")))


def find_secrets(
    documents: DataFrame, model: np.ndarray, threshold: float = THRESHOLD, carried: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Find secrets in every text.

    Returns per row of ``documents``: the ``carried`` columns, and arrays
    ``base_spans`` and ``added_spans`` of ``start``, ``place``, ``end`` and
    ``kind`` (in characters, end exclusive), sorted by start. The added spans
    are tokens that the character models take for random and that no fixed
    pattern has covered. A null text counts as empty.
    """
    return _scanned(documents, model, threshold, carried).select("carried.*", "base_spans", "added_spans")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` of a text that is cut into blocks of ``BLOCK_SIZE``; only their blocks are read."""
    first, last = F.floor(start / BLOCK_SIZE).cast("int"), F.floor(end / BLOCK_SIZE).cast("int")
    skip, left = (start % BLOCK_SIZE).cast("int"), (end % BLOCK_SIZE).cast("int")
    opening, closing = (F.coalesce(F.get(blocks, place), F.lit("")) for place in (first, last))
    inside = F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    across = F.concat(F.substr(opening, skip + 1, F.lit(BLOCK_SIZE)), inside, F.substr(closing, F.lit(1), left))
    return F.when(first == last, F.substr(opening, skip + 1, left - skip)).otherwise(across)


def _without(text: Column, spans: Column, mark: str) -> Column:
    """The text with ``mark`` in place of the spans; overlapping ones become one mark."""
    def cleaned(blocks: Column) -> Column:
        def end(at: Column, span: Column) -> Column:
            return F.greatest(at, span["end"])

        pieces = _walk(
            spans, F.lit(0).cast("long"), end, lambda at, span: F.concat(_between(blocks, at, F.greatest(span["start"], at)), F.lit(mark)),
            lambda at, span: span["start"] >= at, "string",
        )
        rest = _between(blocks, F.array_max(F.transform(spans, lambda span: span["end"])), F.length(text).cast("long"))
        return F.concat(F.array_join(pieces, ""), rest)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_SIZE}}}"), F.lit(0))
    return F.when(F.size(spans) == 0, text).otherwise(_let(blocks, cleaned))


def redact_secrets(documents: DataFrame, model: np.ndarray, threshold: float = THRESHOLD, mark: str = "[secret]") -> DataFrame:
    """Replace the secrets of every ``text``; all other columns stay. A null text stays null."""
    rows = _scanned(documents, model, threshold, documents.columns)
    rows = rows.withColumn("spans", F.array_sort(F.concat("base_spans", "added_spans")))
    cleaned = F.when(F.col("carried")["text"].isNotNull(), _without(F.col("text"), F.col("spans"), mark)).alias("text")
    return rows.select(*(cleaned if name == "text" else F.col("carried")[name].alias(name) for name in documents.columns))


def fit_model(documents: DataFrame) -> np.ndarray:
    """Train the character models for a corpus."""
    words = ordinary_words(documents)
    return train(random_strings(documents.sparkSession).unionByName(words).unionByName(compound_names(words)))


def _count(kind: str) -> Column:
    return F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and all spans."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = find_secrets(documents, fit_model(documents))
    counts = [_count(kind).alias(f"n_{kind}") for kind, *_ in BASE_PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(written(F.col("base_spans")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base_spans", "added_spans"))).alias("spans"),
    )
