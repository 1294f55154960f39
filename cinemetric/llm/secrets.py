"""Leaked keys and tokens in texts, with a random forest against false alarms.

Candidates are all values assigned to a secret's name, keys of distinctive formats
wherever they stand, and all other runs of at least 16 key characters.
A forest trained on labelled findings then tells secrets from serial numbers,
file names and other harmless runs by length, character transitions, the share
of dictionary words in the candidate, path and neighbouring words.

All work is done by DataFrame functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.text import stored
from cinemetric.workspace import table_path

#: Names that a secret is usually assigned to.
NAMES = r"(?i)(?:token|secret|passw(?:or)?d|api_?key|access_?key|private_?key|auth|credential)s?"
#: Keys that their first letters give away.
DISTINCTIVE = r"(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,})(?![A-Za-z0-9])"
_KEY = r"(?<![A-Za-z0-9])" + DISTINCTIVE
_MARK = "[A-Za-z0-9+/_-]"
#: A run starts where no other goes on, is no name with a value behind "=", and ends before a distinctive key.
RUN = (
    rf"(?:(?<!{_MARK})|\G)(?![A-Za-z_][A-Za-z0-9_-]*+={_MARK})(?=[+/_-]*+[A-Za-z0-9])"
    rf"(?:(?!{_KEY}){_MARK}){{16,}}+(?:={{1,2}}(?![A-Za-z0-9+/_=-]))?"
)
_SIGN = r"[=:]{1,2}>?\s{0,4}[\"'`]?"
#: Whatever is assigned to a secret's name: up to the closing quote, or else to white space or the next parameter.
VALUE = (
    rf"(?<={_SIGN})(?<={NAMES}[\"'`]?\s{{0,4}}{_SIGN})(?![=:>])"
    r"(?:(?<=\")[^\"\r\n]++(?=\")|(?<=')[^'\r\n]++(?=')|(?<=`)[^`\r\n]++(?=`)|[^\s\"'`&]*[^\s\"'`&,;.)\]}>])"
)
CANDIDATE = f"{_KEY}|{VALUE}|{RUN}"
#: Words in the dictionary: the most frequent of all texts.
DICTIONARY_WORDS = 2_000
#: Most labelled findings that the forest is trained on.
TRAINING_FINDINGS = 20_000
NUMBERS = ["length", "to_digit", "to_letter", "capitals", "digits", "marks", "hexadecimal", "dictionary", "quoted", "assigned"]


def candidates(docs: DataFrame, key: str = "doc_id", path: str = "source") -> DataFrame:
    """One row per candidate: key, ``path``, ``value``, ``start`` (code points), and the words ``before`` and ``after``.

    Null texts have no candidates.
    """
    found = docs.select(F.col(key), F.col(path).cast("string").alias("path"), "text").where(F.col("text").rlike(CANDIDATE))
    # What lies between candidates gives both their places and their neighbours.
    parts = found.select(
        key,
        "path",
        F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("values"),
        F.split("text", CANDIDATE, -1).alias("gaps"),
    )
    lengths = F.transform("values", lambda v, i: F.char_length(v) + F.char_length(F.get("gaps", i)))
    running = F.aggregate(
        lengths, F.array().cast("array<int>"), lambda seen, n: F.concat(seen, F.array(n + F.coalesce(F.get(seen, F.size(seen) - 1), F.lit(0))))
    )
    rows = parts.withColumn("ends", running).select(key, "path", "gaps", "ends", F.posexplode("values").alias("nth", "value"))
    before, after = F.get("gaps", F.col("nth")), F.get("gaps", F.col("nth") + 1)
    return rows.select(
        key,
        "path",
        "value",
        (F.get("ends", F.col("nth")) - F.char_length("value")).cast("long").alias("start"),
        F.right(before, F.lit(40)).alias("before"),
        F.left(after, F.lit(40)).alias("after"),
    )


def dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of at least three letters over all texts."""
    counted = docs.select(F.explode(F.split(F.lower("text"), r"[^a-z]+")).alias("word")).where("length(word) > 2").groupBy("word").count()
    return [row["word"] for row in counted.orderBy(F.desc("count"), "word").limit(size).collect()]


def _count(pattern: str, column: str = "value") -> Column:
    return F.regexp_count(column, F.lit(pattern)).cast("double")


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """Candidates plus ``features``: figures of the value, and hashed path and neighbouring words."""
    known = F.array(*[F.lit(w) for w in words]).cast("array<string>")
    inside = F.filter(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), 0), lambda w: F.array_contains(known, w))
    numbers = found.withColumns(
        {
            "length": F.char_length("value").cast("double"),
            "to_digit": _count("[A-Za-z][0-9]") / F.char_length("value"),
            "to_letter": _count("[0-9][A-Za-z]") / F.char_length("value"),
            "capitals": _count("[A-Z]") / F.char_length("value"),
            "digits": _count("[0-9]") / F.char_length("value"),
            "marks": _count("[^A-Za-z0-9]") / F.char_length("value"),
            "hexadecimal": F.col("value").rlike("^[0-9a-fA-F]+$").cast("double"),
            "dictionary": F.char_length(F.array_join(inside, "")) / F.char_length("value"),
            "quoted": F.col("before").rlike("[\"'`]$").cast("double"),
            "assigned": F.col("before").rlike("[=:]\\s*[\"'`]?$").cast("double"),
            "word_before": F.lower(F.regexp_extract("before", r"([\p{L}_]+)[^\p{L}]*$", 1)),
            "word_after": F.lower(F.regexp_extract("after", r"^[^\p{L}]*([\p{L}_]+)", 1)),
            "place": F.coalesce("path", F.lit("")),
        }
    )
    hashed = FeatureHasher(inputCols=["word_before", "word_after", "place"], outputCol="names", numFeatures=64).transform(numbers)
    vector = VectorAssembler(inputCols=[*NUMBERS, "names"], outputCol="features", handleInvalid="keep").transform(hashed)
    return vector.select(*found.columns, "features")


def known_formats(found: DataFrame) -> DataFrame:
    """Candidates with ``label`` 1 if in a distinctive key format, or assigned to a secret's name in a usual one, else 0."""
    named = F.col("before").rlike(rf"{NAMES}[\"'`]?\s{{0,4}}{_SIGN}$")
    usual = F.col("value").rlike("^(?:[0-9a-fA-F]{32,}|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|[A-Za-z0-9+/_-]{20,}={0,2})$")
    # Passwords are shorter than keys, but rarely plain words.
    mixed = F.col("value").rlike(r"^(?=.*[A-Za-z])(?:(?=.*[0-9]).{6,}|(?=.*[^A-Za-z])\S{6,})$")
    return found.withColumn("label", (named & (usual | mixed) | F.col("value").rlike(f"^{DISTINCTIVE}$")).cast("double"))


def train_forest(labelled: DataFrame, trees: int = 30) -> RandomForestClassificationModel:
    """Fit on ``features`` and ``label``."""
    return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=11, featuresCol="features", labelCol="label").fit(labelled)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of every document with its probability of being a secret."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    found = stored(known_formats(with_features(stored(candidates(docs), "candidates"), dictionary(docs))), "findings")
    sample = found.orderBy(F.xxhash64("value", "start"), "doc_id").limit(TRAINING_FINDINGS)
    kinds = sample.agg(F.count_distinct("label")).first()[0]
    if kinds < 2:  # nothing to tell apart
        scored = found.withColumn("score", F.col("label"))
    else:
        scored = train_forest(sample).transform(found).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select(
        "doc_id",
        "start",
        F.char_length("value").cast("long").alias("length"),
        F.sha2("value", 256).alias("value_sha256"),
        "score",
        (F.col("score") >= 0.5).alias("secret"),
    )
