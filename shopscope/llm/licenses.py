"""Licences of files, from their own notices or from the nearest licence file above.

Each line of a file, with the lines of a comment joined to one, each paragraph and
the whole text are compared with the licence templates by the cosine of sparse
TF-IDF vectors, so a notice is found however it is wrapped. Most passages hold too
many words that no template has to come close to one; they are left out before
anything is written or shuffled. Files without a notice inherit from the closest
ancestor directory that has a licence file. All of it runs as DataFrame functions.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.llm.license_templates import TEMPLATES
from shopscope.session import write_once

LICENSE_FILE = r"(?i)^(licen[cs]e|copying|copyright|unlicense|notice)([.\-_].*)?$"
_WORD = r"[a-z0-9]+"
# Line breaks inside a comment, with the marks that open its next line.
_COMMENT_BREAK = r"\n[ \t]*(?:#+|//+|\*+|--+|;+|%+)[ \t]*(?=[^\s#/*;%-])"
_PARAGRAPH_BREAK = r"\n[ \t\r]*\n"


def _template_weights() -> tuple[dict[str, float], list[dict]]:
    """The idf of each template word, and each template's unit vector."""
    counts = [Counter(re.findall(_WORD, text.lower())) for _, text in TEMPLATES]
    found = Counter(word for words in counts for word in words)
    idf = {word: math.log((1 + len(TEMPLATES)) / n) for word, n in found.items()}
    vectors = []
    for number, ((name, _), words) in enumerate(zip(TEMPLATES, counts)):
        weights = {word: (1 + math.log(n)) * idf[word] for word, n in words.items()}
        norm = math.sqrt(sum(weight**2 for weight in weights.values()))
        vectors.append({"template": number, "license": name, "weights": {w: x / norm for w, x in weights.items()}})
    return idf, vectors


def _may_reach(words: Column, idf: dict[str, float], unknown: float, min_cosine: float) -> Column:
    """Whether a passage of these words can be as close as ``min_cosine`` to a template.

    With T the length of its vector in template words and U that in others, its cosine is
    at most T / sqrt(T² + U²). A word found c times weighs f(c) = (1 + ln c)² times its
    squared idf. U is at least that of its different other words, found once each. Since
    f is concave, k words found n times in all weigh no more than k f(n / k). This is
    taken apart for words that many templates share, which prose is full of, and for
    those that few have.
    """
    middle = sorted(idf.values())[len(idf) // 5]
    frequent = [word for word, weight in idf.items() if weight <= middle]
    rare = [word for word, weight in idf.items() if weight > middle]

    def most(different: Column, found: Column, heaviest: float) -> Column:
        different = F.greatest(different, F.lit(1))
        return different * (1 + F.log(F.greatest(found / different, F.lit(1.0)))) ** 2 * heaviest**2

    def reaches(facts: Column) -> Column:
        # f(n / k) k grows with k, so the number of frequent words may be overstated.
        known = most(F.least(F.lit(len(frequent)), facts["frequent"]), facts["frequent"], middle)
        known = F.when(facts["frequent"] > 0, known).otherwise(0.0) + F.when(
            facts["rare"] > 0, most(facts["different_rare"], facts["rare"], max(idf.values()))
        ).otherwise(0.0)
        least = (min_cosine - 1e-6) ** 2
        return known * (1 - least) >= facts["others"] * unknown**2 * least

    def facts(rare_words: Column, others: Column) -> Column:
        return F.struct(
            F.size(rare_words).alias("rare"),
            F.size(F.array_distinct(rare_words)).alias("different_rare"),
            F.size(F.array_distinct(others)).alias("others"),
            (F.size(words) - F.size(rare_words) - F.size(others)).alias("frequent"),
        )

    rare_words = F.filter(words, lambda word: word.isin(rare))
    others = F.filter(words, lambda word: ~word.isin(list(idf)))
    # A list of one names the counts, so that each is taken once.
    return F.exists(F.array(facts(rare_words, others)), reaches)


def _constant(df: DataFrame, value: object, schema: str) -> DataFrame:
    """A small fixed table as a plan without Python rows."""
    return df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(value)), f"array<struct<{schema}>>")))


def license_notices(texts: DataFrame, min_cosine: float = 0.7) -> DataFrame:
    """(key, license, cosine): the closest template of each text of ``texts`` (key,
    text) with a notice; of equally close ones the first name."""
    idf, vectors = _template_weights()
    weights = [
        {"word": word, "template": v["template"], "license": v["license"], "share": weight}
        for v in vectors
        for word, weight in v["weights"].items()
    ]
    shares = _constant(texts, weights, "word: string, template: int, license: string, share: double")
    words = _constant(texts, [{"word": w, "idf": x} for w, x in idf.items()], "word: string, idf: double")
    unknown = math.log(1 + len(TEMPLATES))

    lines = F.split(F.regexp_replace(F.concat(F.lit("\n"), "text"), _COMMENT_BREAK, " "), "\n")
    passages = F.array_distinct(F.concat(lines, F.split("text", _PARAGRAPH_BREAK), F.array("text")))
    bags = F.transform(passages, lambda passage: F.regexp_extract_all(F.lower(passage), F.lit(_WORD), F.lit(0)))
    found = (
        texts.select("key", F.explode(F.filter(bags, lambda bag: _may_reach(bag, idf, unknown, min_cosine))).alias("words"))
        .where(F.size("words") > 0)
        # Equal passages have equal hashes and are compared once.
        .select("key", F.struct(F.xxhash64("words"), F.xxhash64(F.lit(1), "words")).alias("line"), "words")
    )
    found = write_once(found, "notice-lines")
    terms = (
        found.groupBy("line").agg(F.first("words").alias("words"))
        .select("line", F.explode("words").alias("word"))
        .groupBy("line", "word")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
        .join(words, "word", "left")
        .withColumn("weight", F.col("tf") * F.coalesce("idf", F.lit(unknown)))
    )
    norms = terms.groupBy("line").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    closest = (
        terms.join(shares, "word")
        .groupBy("line", "template", "license")
        .agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
        .join(norms, "line")
        .withColumn("cosine", F.round(F.col("dot") / F.col("norm"), 6))
        .where(F.col("cosine") >= min_cosine)
        .groupBy("line")
        .agg(F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("best"))
    )
    return (
        found.join(write_once(closest, "notices"), "line")
        .groupBy("key")
        .agg(F.min("best").alias("best"))
        .select("key", "best.license", (-F.col("best.far")).alias("cosine"))
    )


def _directory(path: Column) -> Column:
    """The directory of ``path``, with / at its end; that of a bare name is empty."""
    return F.regexp_extract(path, r"^(.*/)?", 0)


def file_licenses(
    files: DataFrame, path_col: str = "path", text_col: str = "text", output: str = "license", min_cosine: float = 0.7
) -> DataFrame:
    """``files`` with a struct column ``output``: license, cosine, and the directory
    it is inherited from (null for a notice of its own).

    A file without a notice takes the licence of the nearest directory at or above
    its own that has a licence file with a notice; the closest match counts where a
    directory has several. Null texts have no notice, files without a path inherit
    nothing, and where nothing is found all fields are null. Repeated rows get equal
    results. Other columns pass through; a column already named ``output`` is
    replaced.
    """
    key = "__file_key"
    path = F.col(path_col)
    text_key = F.struct(F.xxhash64(text_col), F.xxhash64(F.lit(1), F.col(text_col)))
    keyed = files.withColumn(key, text_key)
    notices = license_notices(keyed.select(F.col(key).alias("key"), F.col(text_col).alias("text")), min_cosine)
    notices = write_once(notices, "file-notices").select(
        F.col("key").alias("__notice_key"), F.col("license").alias("__own"), F.col("cosine").alias("__cosine")
    )

    licensed = (
        keyed.where(F.regexp_extract(path, r"[^/]*$", 0).rlike(LICENSE_FILE))
        .select(_directory(path).alias("above"), F.col(key).alias("file"))
        .join(notices, F.col("file") == F.col("__notice_key"))
        .groupBy("above")
        .agg(F.min(F.struct((-F.col("__cosine")).alias("far"), F.col("__own").alias("license"))).alias("found"))
    )
    # Directories are few beside files, so each looks for its ancestors once.
    parts = F.split("directory", "/")
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/"))),
    )
    inherited = (
        files.where(path.isNotNull()).select(_directory(path).alias("directory")).distinct()
        .select("directory", F.explode(ancestors).alias("above"))
        .join(licensed, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("above", "found"), F.length("above")).alias("nearest"))
        .select(
            F.col("directory").alias("__directory"),
            F.col("nearest.above").alias("__above"),
            F.col("nearest.found.license").alias("__inherited"),
            (-F.col("nearest.found.far")).alias("__inherited_cosine"),
        )
    )
    own = F.col("__own").isNotNull()
    return (
        keyed.join(notices, F.col(key) == F.col("__notice_key"), "left")
        .join(inherited, _directory(path) == F.col("__directory"), "left")
        .withColumn(
            output,
            F.struct(
                F.coalesce("__own", "__inherited").alias("license"),
                F.coalesce("__cosine", "__inherited_cosine").alias("cosine"),
                F.when(~own, F.col("__above")).alias("inherited_from"),
            ),
        )
        .drop(key, "__notice_key", "__own", "__cosine", "__directory", "__above", "__inherited", "__inherited_cosine")
    )
