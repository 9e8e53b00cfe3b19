"""Search for secrets in texts, with a random forest that removes false positives.

Any long run of key-like characters is a candidate, and most of them are checksums,
identifiers or long words.  The forest, trained on labelled findings, tells them
apart by the candidate's length and changes of character class, by how much of it
common words cover, and by the words around it and the path it was found under.
Everything here is built from Spark SQL functions and Spark's own models.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.line_quality import bind
from quire.session import fresh_location, remove_folder

#: Runs joined by dots are one candidate, as in signed web tokens.
_KEY = r"[A-Za-z0-9+/_-]{16,}(?:\.[A-Za-z0-9+/_-]{16,})*={0,2}"
#: What separates the parts of a word without white space, such as minified code or a URL.
_BREAK = r"[,;&?|<>(){}\[\]]+"
_NUMBERS = ["length", "transitions", "digit_share", "upper_share", "word_share", "slashes"]
_WORDS = ["top_folder", "folder", "ending", "before_2", "before_1", "after_1"]


def _letters(text: Column) -> Column:
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}=:]", "")


def find_candidates(texts: DataFrame) -> DataFrame:
    """One row for each key-like run of 16 characters or more in `text`.

    Adds `word_number` (words are split at white space and counted from 0),
    `candidate`, and the neighbours `before_2`, `before_1` and `after_1`, lower-case
    letters, `=` and `:` only, to the other columns.  A word can hold many runs, as in
    minified code; what stands next to a run in its own word is nearer than other words,
    and is split at commas, brackets and the like.  A null or empty text gives none.
    """

    def found(words: Column) -> Column:
        numbers = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.char_length(F.get(words, i)) >= 16)
        return F.transform(
            numbers,
            lambda i: F.struct(
                i.alias("word_number"),
                F.get(words, i).alias("word"),
                F.array(_letters(F.get(words, i - 2)), _letters(F.get(words, i - 1))).alias("before"),
                _letters(F.get(words, i + 1)).alias("after"),
            ),
        )

    def parts(text: Column) -> Column:
        return F.filter(F.transform(F.split(text, _BREAK), _letters), lambda part: part != "")

    def runs(both: Column) -> Column:
        keys, gaps = both["keys"], both["gaps"]

        def described(key: Column, k: Column) -> Column:
            earlier = F.when(k == 0, F.col("before")).otherwise(F.array(F.lit(""), _letters(F.get(keys, k - 1))))
            later = F.when(k == F.size(keys) - 1, F.col("after")).otherwise(_letters(F.get(keys, k + 1)))
            return bind(
                F.concat(earlier, parts(F.get(gaps, k))),
                lambda before: F.struct(
                    key.alias("candidate"),
                    F.element_at(before, -2).alias("before_2"),
                    F.element_at(before, -1).alias("before_1"),
                    F.coalesce(F.get(parts(F.get(gaps, k + 1)), F.lit(0)), later).alias("after_1"),
                ),
            )

        return F.transform(keys, described)

    names = ["word_number", "candidate", "before_2", "before_1", "after_1"]
    rest = [F.col(name) for name in texts.columns if name != "text" and name not in names]
    likely = texts.where(F.col("text").rlike(_KEY)).select(F.struct(*rest).alias("rest"), "text")
    words = likely.select("rest", F.explode(bind(F.split("text", r"\s+"), found)).alias("found")).select("rest", "found.*")
    both = F.struct(
        F.regexp_extract_all("word", F.lit(_KEY), F.lit(0)).alias("keys"), F.split("word", _KEY, -1).alias("gaps")
    )
    rows = words.where(F.col("word").rlike(_KEY)).select("rest", "word_number", F.explode(bind(both, runs)).alias("run"))
    return rows.select("rest.*", "word_number", "run.*")


def common_words(documents: DataFrame, n: int = 300) -> list[str]:
    """The `n` most frequent words of three letters or more, counted over all texts."""
    words = documents.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counted = words.where(F.char_length("word") >= 3).groupBy("word").count()
    return [row["word"] for row in counted.orderBy(F.desc("count"), "word").limit(n).collect()]


def _path_parts(path: Column) -> dict[str, Column]:
    """What files share: the first part of a path, the folder that holds the file, and the name's ending."""

    def part(value: Column) -> Column:
        return F.coalesce(value, F.lit(""))

    parts = F.array_remove(F.split(F.lower(part(path.cast("string"))), "/"), "")
    name = part(F.get(parts, F.size(parts) - 1))
    return {
        "top_folder": part(F.get(parts, F.lit(0))),
        "folder": part(F.get(parts, F.size(parts) - 2)),
        "ending": F.regexp_extract(name, r"\.([^.]*)$", 1),
    }


def _measured(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    candidate = F.col("candidate")
    size = F.char_length(candidate)

    def share_without(pattern: str, text: Column = candidate) -> Column:
        return (size - F.char_length(F.regexp_replace(text, pattern, ""))) / size

    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(candidate, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    longest_first = "|".join(sorted(dictionary, key=lambda word: (-len(word), word))) or "(?!)"
    return candidates.withColumns(
        {
            "length": size.cast("double"),
            "transitions": (F.char_length(F.regexp_replace(classes, r"(.)\1+", "$1")) - 1) / size,
            "digit_share": share_without("[0-9]"),
            "upper_share": share_without("[A-Z]"),
            "word_share": share_without(longest_first, F.lower(candidate)),
            "slashes": share_without("/"),
            **_path_parts(F.col("path")),
        }
    )


def train(findings: DataFrame, dictionary: list[str], max_findings: int = 20_000, seed: int = 7) -> PipelineModel | None:
    """Fit the forest on at most `max_findings` labelled findings.

    `findings` has `path`, `text` (the surroundings), `finding` (a part of the text)
    and `is_secret`.  It labels the candidates that overlap with the finding.  Rows with a
    null among the last three are left out, and so are findings without a key-like
    run, such as short passwords.  Without any labelled candidate there is no forest.
    The measured findings are written once, so that every pass of the training reads the same rows.
    """
    spark = findings.sparkSession
    labelled = find_candidates(findings.where(F.col("is_secret").isNotNull())).where(
        F.contains("finding", "candidate") | F.contains("candidate", F.nullif("finding", F.lit("")))
    )
    rows = _measured(labelled.limit(max_findings), dictionary).withColumn("label", F.col("is_secret").cast("double"))
    stages = [
        FeatureHasher(inputCols=_WORDS, outputCol="words", numFeatures=256),
        VectorAssembler(inputCols=[*_NUMBERS, "words"], outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=10, featureSubsetStrategy="0.3", seed=seed),
    ]
    path = fresh_location(spark, "findings")
    rows.select(*_WORDS, *_NUMBERS, "label").write.parquet(path)
    measured = spark.read.parquet(path)
    model = None if measured.isEmpty() else Pipeline(stages=stages).fit(measured)
    remove_folder(spark, path)
    return model


def score(documents: DataFrame, model: PipelineModel | None, dictionary: list[str]) -> DataFrame:
    """`(doc_id, word_number, candidate, probability)` of every candidate in `doc_id`, `path` and `text`.

    Without a model, no candidate has a probability.
    """
    measured = _measured(find_candidates(documents.select("doc_id", "path", "text")), dictionary)
    if model is None:
        return measured.select("doc_id", "word_number", "candidate", F.lit(None).cast("double").alias("probability"))
    scored = model.transform(measured)
    return scored.select(
        "doc_id", "word_number", "candidate", vector_to_array("probability")[1].alias("probability")
    )


def find_secrets(documents: DataFrame, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The candidates of all documents that the forest takes for secrets, with their probability.

    `documents` has `doc_id`, `path` and `text`.  Repeated rows each give their
    findings, and a document without any has no row.  A null text has none, and a
    null path is one without folders.  Empty tables, of documents or of findings, give no rows.
    """
    dictionary = common_words(documents)
    model = train(findings, dictionary)
    return score(documents, model, dictionary).where(F.col("probability") >= threshold)
