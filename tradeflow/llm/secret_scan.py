"""Secret scan: known credential patterns, and random strings told from identifiers by Markov models.

Patterns find assigned passwords and tokens, access keys and long hex digests.
Two character Markov models, one of random strings and one of ordinary
identifiers, are then trained on all values that the patterns have labelled and
all long words of the same corpus; a longer token is reported if the
log-likelihood ratio of its parts favours the random model clearly.  Paths, web
addresses, names of classes and constants, numbers and UUIDs are made of ordinary
parts and stay.  Everything runs on DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.tables import read_table
from tradeflow.session import work_dir

# Kinds in the order in which spans with the same start are listed: pattern, group that holds the value, its least length.
# The first letters of the keywords are looked for ahead of them, which passes over most of a text faster.
PATTERNS = {
    "assign": (r"""(?=[AaPpSsTt])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"(?<![A-Za-z0-9_])[A-Za-z][A-Za-z0-9_]{9,18}(?![A-Za-z0-9_])"  # shorter than a token, so that none is learned as an identifier
SEPARATORS = "[/+=_-]+"
LEAST_PART = 8  # characters of a part between separators that can speak for a random string
UUID = "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"  # names a thing, and is no secret
INITIAL = "(?<![A-Z0-9])[A-Z](?=[a-z])"  # capital at the start of a word, as in camelCase
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
WIDTH = len(ALPHABET) + 1  # one more class for all other characters
LEAST_RATIO = 15.0  # natural log: how much likelier a reported token is under the random model
LEAST_COUNT = 0.5  # added to the count of each pair of characters
# Even odds for the next character, mixed in as a multiple of what was counted: for identifiers and for random strings.
# Labelled values are often of one alphabet, such as hex digits, but random strings may use any.
EVEN_ODDS = (0.01, 1.0)


def _matches(text: Column, pattern: str, group: int) -> Column:
    """All matches in order: length of the text since the last one, own length, and the value."""
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    gaps = F.split(text, pattern, -1)
    each = F.zip_with(F.slice(gaps, 1, F.size(whole)), F.arrays_zip(whole.alias("whole"), value.alias("value")), lambda gap, m: F.struct(F.char_length(gap).alias("gap"), F.char_length(m["whole"]).alias("size"), m["value"].alias("value")))
    return F.when(text.rlike(pattern), each)


def _bigrams(value: Column) -> Column:
    """Codes of neighbouring characters."""
    classes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.zip_with(F.slice(classes, 1, F.size(classes) - 1), F.slice(classes, 2, F.size(classes) - 1), lambda a, b: a * WIDTH + b)


def neighbours(labelled: DataFrame) -> DataFrame:
    """How often each two neighbouring characters occur in the values of each label: label, pair, count."""
    at = labelled.where(F.char_length("value") > 1).select("label", "value", F.explode(F.sequence(F.lit(1), F.char_length("value") - 1)).alias("at"))
    return at.groupBy("label", F.substring("value", F.col("at"), F.lit(2)).alias("pair")).count()


def count_pairs(random_values: DataFrame, identifiers: DataFrame) -> list[list[int]]:
    """How often each pair of characters occurs in identifiers and in random strings (column value).

    Only these counts reach the driver.
    """
    labelled = random_values.select(F.lit(1).alias("label"), "value").unionByName(identifiers.select(F.lit(0).alias("label"), "value"))
    counts = [[0] * WIDTH**2, [0] * WIDTH**2]
    for row in neighbours(labelled).collect():  # at most two rows for each pair of the characters that the patterns allow
        first, second = (ALPHABET.find(c) + 1 for c in row["pair"])
        counts[row["label"]][first * WIDTH + second] += row["count"]
    return counts


def pair_ratios(counts: list[list[int]]) -> list[float]:
    """Log-likelihood ratio of each pair of characters, random strings against identifiers.

    Even odds keep their share however much was counted, so the ratios don't
    drift as a corpus grows.  Constants are identifiers in capitals, so pairs of
    small letters count for capitals too.  Characters outside the alphabet say nothing.
    """
    identifiers, logs = list(counts[0]), []
    for a in range(1, 27):
        for b in range(1, 27):
            identifiers[(a + 26) * WIDTH + b + 26] += counts[0][a * WIDTH + b]
    for known, even in zip((identifiers, counts[1]), EVEN_ODDS):
        rows = [known[i : i + WIDTH] for i in range(0, WIDTH**2, WIDTH)]
        added = [LEAST_COUNT + even * sum(row) / WIDTH for row in rows]
        logs.append([math.log((n + more) / (sum(row) + WIDTH * more)) for row, more in zip(rows, added) for n in row])
    return [r - i if pair >= WIDTH and pair % WIDTH else 0.0 for pair, (i, r) in enumerate(zip(*logs))]


def random_ratio(value: Column, ratios: list[float]) -> Column:
    """How much likelier a string is under the random model, as a natural logarithm.

    The sum over its parts between separators; ordinary parts don't count against random ones.
    """
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    parts = F.filter(F.split(value, SEPARATORS), lambda part: (F.char_length(part) >= LEAST_PART) & part.rlike("[A-Za-z]"))
    ratio = lambda part: F.aggregate(_bigrams(F.regexp_replace(part, INITIAL, " ")), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
    return F.when(value.rlike(UUID), 0.0).otherwise(F.aggregate(F.transform(parts, ratio), F.lit(0.0), lambda total, part: total + F.greatest(part, F.lit(0.0))))


def find_secrets(docs: DataFrame, matches_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets of every document: doc (row number), the id column, and spans.

    ``spans`` is a sorted array of (start, kind, end), where start and end count
    code points and ``kind`` is an index into ``KINDS``; it is empty for clean,
    empty and null texts.  Matches of one pattern never overlap; a random token
    is only reported where no pattern has matched.  Matches are kept in
    ``matches_path``, a new folder that all executors share.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = [_matches(text, pattern, group).alias(kind) for kind, (pattern, group, _) in PATTERNS.items()]
    docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col), *found, _matches(text, TOKEN, 0).alias(RANDOM)).write.parquet(matches_path)
    stored = spark.read.parquet(matches_path)

    each = None
    for i, kind in enumerate(KINDS):
        rows = stored.where(F.col(kind).isNotNull()).select("doc", F.lit(i).alias("kind"), F.posexplode(kind).alias("nth", "match")).select("doc", "kind", "nth", "match.*")
        each = rows if each is None else each.unionByName(rows)
    so_far = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("doc", "kind").orderBy("nth"))
    placed = each.select("doc", "kind", "value", (so_far - F.col("size")).alias("start"), so_far.alias("end"))
    least = F.element_at(F.array(*[F.lit(size) for _, _, size in PATTERNS.values()], F.lit(0)), F.col("kind") + 1)
    placed = placed.where(F.char_length("value") >= least)

    assigned = PATTERNS["assign"][0]
    unassigned = F.when(text.rlike(assigned), F.regexp_replace(text, assigned, " ")).otherwise(text)
    words = docs.select(F.explode(F.regexp_extract_all(unassigned, F.lit(IDENTIFIER), F.lit(0))).alias("value"))
    known = placed.where(F.col("kind") < len(PATTERNS))
    ratios = pair_ratios(count_pairs(known, words.where(~F.col("value").rlike("^AKIA|[0-9a-f]{16}"))))

    by_start = Window.partitionBy("doc").orderBy("start", "kind")
    pattern_only = lambda c: F.when(F.col("kind") < len(PATTERNS), F.col(c))
    before = F.max(pattern_only("end")).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(pattern_only("start")).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    kept = placed.withColumn("free", free).where((F.col("kind") < len(PATTERNS)) | (F.col("free") & (random_ratio(F.col("value"), ratios) >= LEAST_RATIO)))
    spans = kept.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return stored.select("doc", id_col).join(spans, "doc", "left").withColumn("spans", F.coalesce("spans", none))


def span_text(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; spans that overlap or touch share one."""
    end_before = lambda i: F.coalesce(F.array_max(F.transform(F.slice(spans, 1, i), lambda s: s["end"])), F.lit(0))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(text).cast("long")))
    gaps = F.transform(starts, lambda start, i: F.substring(text, (end_before(i) + 1).cast("int"), (start - end_before(i)).cast("int")))
    inner = F.filter(gaps, lambda gap, i: (gap != "") | (i == 0) | (i == F.size(spans)))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(inner, mark))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts for each pattern, a digest of the pattern spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"), work_dir(spark, "secret-matches") + "/matches")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = span_text(F.filter("spans", lambda s: s["kind"] < len(PATTERNS)))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(base, 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
