"""Credentials in text: known forms, and strings too random to be words.

Candidates are long unbroken strings. From their characters follows the
encoding (base64, base32 or hexadecimal) and how often its characters repeat.
Three tests look at each one: how even the use of the alphabet is
(chi-squared), how often values cross the middle of the alphabet (runs), and
whether neighbours depend on each other (serial correlation). Each length
class has its own false-discovery control, as short strings look random more
easily. In base64, where short keys repeat too few characters to tell, the
kinds of neighbouring characters are compared with those in names. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import documents, id_and_text, saved

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
# A value may follow its name and '='; the name itself, which '=' follows, is no candidate.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/_=-])"
KINDS = ["assign", "access", "hex", "random"]

# Share of false discoveries accepted among strings of 32 characters or more, and among shorter ones.
FALSE_DISCOVERIES = 0.001
FALSE_SHORT_DISCOVERIES = 0.02
# The runs and correlation tests reject a string beyond this many standard errors.
TEST_ERRORS = 3.3
# Alphabet in order of value, and how often two characters of ordinary text in it are equal.
ENCODINGS = {
    "hex": ("^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.14),
    "base32": ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066),
    "base64": ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.06),
}
# Kinds of characters: vowels, frequent and rare consonants, the same as capitals, digits, and signs.
CHARACTER_KINDS = ["aeiou", "tnsrlhdcmpg", "jqxzkvwybf", "AEIOU", "TNSRLHDCMPG", "JQXZKVWYBF", "0123456789", "+/"]
# How often, in percent, a character of each kind (column) follows one of another (row) in names from program text.
NEIGHBOURS_IN_NAMES = [
    [7, 68, 11, 2, 1, 0.5, 3, 8],
    [42, 25, 5, 4, 2, 0.5, 6, 16],
    [21, 28, 10, 8, 5, 1, 17, 11],
    [1, 10, 12, 11, 48, 6, 6, 6],
    [5, 12, 2, 22, 30, 8, 8, 13],
    [5, 3, 1, 16, 47, 6, 11, 11],
    [4, 11, 6, 3, 1, 1, 58, 16],
    [10, 44, 6, 6, 12, 9, 10, 3],
]


def _spans(kind: int, pattern: str, value_group: int = 0) -> Column:
    """All matches as ``kind, start, end, value``: their places follow from the lengths of the pieces between them."""
    gaps = F.split("text", pattern, -1)
    whole = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(value_group)) if value_group else whole
    empty = F.array().cast("array<struct<kind:int,start:bigint,end:bigint,value:string>>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["whole"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    parts = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), values.alias("value"))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans"))
    found = F.aggregate(parts, begin, step, lambda done: done["spans"])
    return F.when(F.col("text").rlike(pattern), found).otherwise(empty)


def _scan(docs: DataFrame) -> DataFrame:
    """Known forms and candidates of each text."""
    spans = id_and_text(docs).select(
        "doc_id",
        F.filter(_spans(0, ASSIGN, 1), lambda s: F.char_length(s["value"]) >= 8).alias("assign"),
        _spans(1, ACCESS).alias("access"),
        _spans(2, HEX).alias("hex"),
        _spans(3, CANDIDATE).alias("candidates"),
    )
    known = F.concat("assign", "access", "hex")
    apart = lambda c: ~F.exists("known", lambda s: (s["start"] < c["end"]) & (s["end"] > c["start"]))
    bare = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    return spans.select("doc_id", "candidates", known.alias("known")).select(
        "doc_id", F.transform("known", bare).alias("known"), F.filter("candidates", apart).alias("candidates")
    )


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (polynomial approximation, for z of at least 0)."""
    t = 1 / (1 + 0.2316419 * z)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.exp(-z * z / 2) / 2.5066282746310002 * series


def _unlike_names(neighbours: Column) -> Column:
    """Logarithm of how much likelier the neighbours of a base64 string are in a random one than in a name."""
    alphabet = ENCODINGS["base64"][1]
    kind_of = F.array(*[F.lit(next(i for i, kind in enumerate(CHARACTER_KINDS) if c in kind)) for c in alphabet])
    ratios = [
        log(len(kind) / len(alphabet) / (percent / sum(row)))
        for row in NEIGHBOURS_IN_NAMES
        for kind, percent in zip(CHARACTER_KINDS, row)
    ]
    ratio_of = F.array(*map(F.lit, ratios))
    pair = lambda x: F.get(kind_of, x["a"]) * len(CHARACTER_KINDS) + F.get(kind_of, x["b"])
    return F.aggregate(neighbours, F.lit(0.0), lambda total, x: total + F.get(ratio_of, pair(x)))


def randomness(candidates: DataFrame) -> DataFrame:
    """Test results of each ``value``: ``encoding, length, p_words, crossings, correlation``.

    ``p_words`` is the chance that ordinary text of this length uses its
    alphabet so evenly or, in base64, that a name has neighbours so unlike
    names; the other two are in standard errors from what random
    strings show. Strings of letters only, or of digits only, are no candidates.
    """
    value = F.regexp_replace("value", "=+$", "")
    named = candidates.where(F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")).withColumn("body", value)
    encoding = F.when(F.col("body").rlike(ENCODINGS["hex"][0]), "hex").when(
        F.col("body").rlike(ENCODINGS["base32"][0]), "base32"
    )
    named = named.withColumn("encoding", encoding.otherwise("base64"))
    by_encoding = lambda tell: F.coalesce(*[F.when(F.col("encoding") == k, F.lit(tell(*v[1:]))) for k, v in ENCODINGS.items()])
    text = F.when(F.col("encoding") == "hex", F.lower("body")).otherwise(F.translate("body", "-_", "+/"))
    digits = F.transform(F.split(text, ""), lambda c: F.instr(F.col("alphabet"), c) - 1)
    named = named.withColumn("alphabet", by_encoding(lambda alphabet, _: alphabet))
    named = named.withColumn("digits", F.filter(digits, lambda d: d >= 0)).withColumn("length", F.size("digits"))
    n, size = F.col("length").cast("double"), F.char_length("alphabet").cast("double")
    counts = F.transform(
        F.array_distinct("digits"), lambda d: F.size(F.filter("digits", lambda x: x == d)).cast("double")
    )
    equal_pairs = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * (c - 1) / 2)
    pairs, words = n * (n - 1) / 2, by_encoding(lambda _, repeats: repeats)
    evenness = (words * pairs - equal_pairs) / F.sqrt(pairs * words * (1 - words))
    # Chi-squared against equal use of the alphabet, in standard errors of a random string.
    uneven = (equal_pairs - pairs / size) / F.sqrt(pairs / size * (1 - 1 / size))
    neighbours = F.arrays_zip(
        F.slice("digits", 1, F.col("length") - 1).alias("a"), F.slice("digits", 2, F.col("length") - 1).alias("b")
    )
    middle = (size - 1) / 2
    crossed = F.size(F.filter(neighbours, lambda x: (x["a"] > middle) != (x["b"] > middle))).cast("double")
    even = F.when(evenness > 0, _upper_tail(evenness)).otherwise(1.0)
    # A name exceeds a likelihood ratio of r with a chance of 1/r at most. Two tests double the chance of an error.
    unlike = F.when(F.col("encoding") == "base64", 2 * F.least(even, F.exp(-_unlike_names(neighbours)))).otherwise(even)
    products = F.aggregate(neighbours, F.lit(0.0), lambda total, x: total + (x["a"] - middle) * (x["b"] - middle))
    return named.select(
        *candidates.columns,
        "encoding",
        "length",
        F.least(unlike, F.lit(1.0)).alias("p_words"),
        uneven.alias("unevenness"),
        ((crossed - (n - 1) / 2) / F.sqrt((n - 1) / 4)).alias("crossings"),
        (products / (F.sqrt(n - 1) * (size * size - 1) / 12)).alias("correlation"),
    )


def discoveries(
    tested: DataFrame, share: float = FALSE_DISCOVERIES, short_share: float = FALSE_SHORT_DISCOVERIES
) -> DataFrame:
    """Rows whose ``p_words`` passes the false-discovery control of their length class.

    ``short_share`` holds for strings of less than 32 characters.

    The step-up rule needs the rank of each probability; ranks come from counts
    in fixed steps of its logarithm, so no sort of all candidates is needed.
    """
    length_class = F.least(F.floor(F.log2("length") * 2), F.lit(20)).cast("int")
    step = F.least(F.floor(-F.log10(F.greatest("p_words", F.lit(1e-40))) * 10), F.lit(400)).cast("int")
    tested = tested.withColumn("_class", length_class).withColumn("_step", step)
    counts = tested.groupBy("_class", "_step").agg(F.count("*").alias("n"))
    # At most 21 classes of 401 steps.
    lists = counts.groupBy("_class").agg(F.sum("n").alias("all"), F.collect_list(F.struct("_step", "n")).alias("steps"))
    reached = lambda s: F.aggregate(
        "steps", F.lit(0).cast("bigint"), lambda total, x: total + F.when(x["_step"] >= s, x["n"]).otherwise(0)
    )
    accepted = F.when(F.col("_class") < 10, short_share).otherwise(share)
    passes = F.filter("steps", lambda x: F.pow(F.lit(10.0), -x["_step"] / 10) * F.col("all") <= accepted * reached(x["_step"]))
    limits = lists.select("_class", F.array_min(F.transform(passes, lambda x: x["_step"])).alias("_limit"))
    steady = (F.abs("crossings") <= TEST_ERRORS) & (F.abs("correlation") <= TEST_ERRORS) & (F.col("unevenness") <= TEST_ERRORS)
    kept = tested.join(F.broadcast(limits.where("_limit is not null")), "_class").where((F.col("_step") >= F.col("_limit")) & steady)
    return kept.drop("_class", "_step", "_limit")


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    tell = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(spans), tell), ",")


def secrets(docs: DataFrame) -> DataFrame:
    """Find credentials in every whole text.

    Returns ``doc_id, n_assign, n_access, n_hex`` (known forms),
    ``base_sha256`` (hash of those spans, written ``kind:start:end`` in order
    of start), ``spans`` (with the random strings that the tests add) and
    ``n_random``. Null texts count as empty, which gives zeros and empty
    spans; offsets are code points, ends exclusive.
    """
    scanned = saved(_scan(docs), "secret-spans")
    found = discoveries(randomness(scanned.select("doc_id", F.inline("candidates"))))
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "kind", "end")).alias("random"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    result = scanned.join(found, "doc_id", "left").withColumn("random", F.coalesce("random", none))
    count = lambda k: F.size(F.filter("known", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{KINDS[k]}")
    return result.select(
        "doc_id",
        *map(count, range(3)),
        F.sha2(_joined(F.col("known")), 256).alias("base_sha256"),
        _joined(F.concat("known", "random")).alias("spans"),
        F.size("random").cast("bigint").alias("n_random"),
    )


def run_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets(documents(spark, tables_dir))
