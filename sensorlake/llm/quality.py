"""Quality rules: how far a text's make-up diverges from that of its language.

For every language the corpus gives two references: the shares of character classes
and the shares of its most common words.  A text is rejected when the Jensen-Shannon
distance of its own shares from either reference is too large; texts with few words
are not judged so, as their shares say little.  Texts that are very short or mostly
repeat themselves are rejected by count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.staging import stage

SPACE = r"[ \t-\r]+"
LEAST_WORDS = 50
COMMON_WORDS = 16
LISTED_REPEATS = 16
#: Distances (0 to 1) from the language's reference beyond which a text is rejected.
MOST_CLASS_DISTANCE = 0.3
MOST_WORD_DISTANCE = 0.4

#: Plain lower-case letters, all other letters, and so on.
CLASSES = ["plain", "letter", "digit", "space", "symbol", "other"]
_STEPS = ["[a-z]+", r"\p{L}+", "[0-9]+", SPACE, "[#*$%&|<>]+"]

ADDED = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "class_distance",
    "word_distance",
    "base_failed",
    "kept",
]


def split_words(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(words: str) -> dict[str, Column]:
    """Steps to ``n_repeat_words``: words in 3-word windows that occur twice or more in the text."""
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    again = F.array_distinct(F.filter("ordered", lambda h, k: h == F.get("ordered", k - 1)))
    # A few repeated windows are looked up in a list; many are found by sorting all with their places.
    listed = F.filter(
        F.transform("windows", lambda h, i: F.when(F.array_contains("again", h), i)), lambda i: i.isNotNull()
    )
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = F.filter(
        "placed",
        lambda x, k: (x["h"] == F.get("placed", k - 1)["h"]) | (x["h"] == F.get("placed", k + 1)["h"]),
    )
    few = F.size("again") <= LISTED_REPEATS
    sorted_starts = F.sort_array(F.transform(sorted_, lambda x: x["i"]))
    covered = F.transform("starts", lambda p, k: F.least(F.coalesce(F.get("starts", k + 1) - p, F.lit(3)), F.lit(3)))
    total = F.aggregate(covered, F.lit(0), lambda a, x: a + x)
    return {
        "windows": windows,
        "ordered": F.sort_array("windows"),
        "again": again,
        "placed": F.when(~few, placed),
        "starts": F.when(F.size("again") == 0, F.array().cast("array<int>")).when(few, listed).otherwise(sorted_starts),
        "n_repeat_words": F.coalesce(total, F.lit(0)).cast("long"),
    }


def measure(frame: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition counts and ``classes``, the count of each character class."""
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    frame = frame.withColumns({"words": split_words(F.col(text)), "lines": lines, "content": content})
    steps, counts = class_counts("content")
    for name, column in steps.items():
        frame = frame.withColumn(name, column)
    frame = frame.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": (F.length("content") - counts[CLASSES.index("space")]).cast("long"),
            "n_symbols": counts[CLASSES.index("symbol")].cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "classes": F.array(*(c.cast("long") for c in counts)),
        }
    ).drop("lines", "content", *steps)
    for name, column in repeated_words("words").items():
        frame = frame.withColumn(name, column)
    return frame.drop("windows", "ordered", "again", "placed", "starts")


def class_counts(text: str) -> tuple[dict[str, Column], list[Column]]:
    """Steps that take each character class out of what the ones before left, and the counts after them."""
    names = [text, *(f"{text}{k}" for k in range(1, len(CLASSES)))]
    steps = {after: F.regexp_replace(before, p, "") for before, after, p in zip(names, names[1:], _STEPS)}
    left = [F.length(c) for c in names]
    return steps, [a - b for a, b in zip(left, [*left[1:], F.lit(0)])]


def shares(counts: str) -> Column:
    """Counts as shares of their sum."""
    total = F.greatest(F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(1))
    return F.transform(counts, lambda n: n / total)


def word_shares() -> Column:
    """Share of each common word among a text's words, and of all others at the end."""

    def share(word: Column) -> Column:
        spaced = F.concat(F.lit(" "), word, F.lit(" "))
        taken = F.octet_length("spaced") - F.octet_length(F.replace("spaced", spaced, F.lit("")))
        return taken / (F.octet_length(spaced) * F.greatest(F.col("n_words"), F.lit(1)))

    return with_rest(F.transform("common_words", share))


def with_rest(parts: Column) -> Column:
    """Shares and what they leave of 1."""
    rest = F.aggregate(parts, F.lit(1.0), lambda a, x: a - x)
    return F.concat(parts, F.array(F.greatest(rest, F.lit(0.0))))


def language_references(frame: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """One row per ``language``: ``class_shares``, ``common_words`` and ``word_shares``, over all its texts.

    The common words come lower-cased, most frequent first, ties in alphabetical order;
    the last share is that of all other words.
    """
    source = frame.select(F.col(language).alias("language"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    words = source.select("language", F.explode(split_words(F.col("content"))).alias("word"))
    counted = stage(words.groupBy("language", "word").agg(F.count("*").alias("n")), "word-counts")

    # White space is what the words leave of all texts; the other classes are counted once per distinct word.
    classes = counted.withColumn("size", F.length("word"))
    steps, counts = class_counts("word")
    for name, column in steps.items():
        classes = classes.withColumn(name, column)
    sums = [F.sum(c * F.col("n")).alias(name) for c, name in zip(counts, CLASSES) if name != "space"]
    classes = classes.groupBy(F.col("language").alias("of")).agg(F.sum(F.col("size") * F.col("n")).alias("in_words"), *sums)
    lengths = source.groupBy("language").agg(F.sum(F.length("content")).alias("total"))
    classes = lengths.join(F.broadcast(classes), F.col("language").eqNullSafe(F.col("of")), "left").drop("of")
    classes = classes.withColumn("space", F.col("total") - F.coalesce("in_words", F.lit(0)))
    classes = classes.select("language", F.array(*(F.coalesce(c, F.lit(0)) for c in CLASSES)).alias("class_counts"))
    classes = classes.select("language", shares("class_counts").alias("class_shares"))

    counted = counted.groupBy("language", F.lower("word").alias("word")).agg(F.sum("n").alias("n"))
    totals = counted.groupBy("language").agg(F.sum("n").alias("total"))
    # Only words that make up a thousandth of their language are ranked: a thousand at most.
    ranked = (
        counted.alias("w")
        .join(F.broadcast(totals.alias("t")), F.col("w.language").eqNullSafe(F.col("t.language")))
        .where("n * 1000 >= total")
        .select("w.language", "word", (F.col("n") / F.col("total")).alias("share"))
    )
    top = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("share")).alias("share"), "word"))), 1, COMMON_WORDS)
    common = ranked.groupBy("language").agg(top.alias("top"))
    common = common.select(
        F.col("language").alias("of"),
        F.transform("top", lambda x: x["word"]).alias("common_words"),
        with_rest(F.transform("top", lambda x: -x["share"])).alias("word_shares"),
    )
    return classes.join(common, F.col("language").eqNullSafe(F.col("of")), "left").drop("of")


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two arrays of shares."""

    def term(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda x, y: (term(x, y) + term(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def judge_quality(frame: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Add the counts, both distances, ``base_failed`` and ``kept`` to every row.

    A null text has no words and fails.  Texts without a language are held against each
    other.  Equal rows get equal results; columns named as those added are replaced.
    """
    kept = [c for c in frame.columns if c not in ADDED]
    source = frame.select(
        *(F.col(c).alias(f"kept_{k}") for k, c in enumerate(kept)), F.col(text).alias("text"), F.col(language).alias("lang")
    )
    references = stage(language_references(source), "language-references")
    measured = measure(source).join(F.broadcast(references), F.col("lang").eqNullSafe(F.col("language")), "left")
    measured = measured.withColumn("spaced", F.concat(F.lit(" "), F.lower(F.array_join("words", "  ")), F.lit(" ")))
    measured = measured.withColumn("common", word_shares()).withColumn("classes", shares("classes"))
    measured = measured.withColumns(
        {
            "class_distance": distance(F.col("classes"), F.col("class_shares")),
            "word_distance": distance(F.col("common"), F.col("word_shares")),
            "base_failed": (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        }
    )
    close = (F.col("class_distance") <= MOST_CLASS_DISTANCE) & (F.col("word_distance") <= MOST_WORD_DISTANCE)
    # Without a reference there is nothing to diverge from.
    verdict = ~F.col("base_failed") & F.coalesce(close, F.lit(True))
    measured = measured.withColumn("kept", verdict)
    # As the output of a generator, the results are computed before a caller's filter on them,
    # which Spark would else move down and expand into every step above.
    results = F.inline(F.array(F.struct(*ADDED)))
    return measured.select(*(F.col(f"kept_{k}").alias(c) for k, c in enumerate(kept)), results)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances and verdict for every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return judge_quality(documents).drop("text", "lang")
