"""Secret scans with a random forest that removes false positives.

Any run of letters and digits may be a key, or a checksum, a commit or a word.
Candidates are found by shape or by the assignment before them, described by
their length, character transitions, share of dictionary words, the path they
stand in and the words beside them, and judged by a random forest trained on
labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driveline.llm.store import written

#: Characters that end a value, in settings, query strings and JSON alike.
ENDS = r"""\s"'`,;&<>|\\=:"""
#: Equals signs that fill up a value, not those that assign one.
PADDING = "(?:={1,2}(?![^&,;<>\"'` ]))?"
#: Any value of at least 4 characters after an assignment.
ASSIGNED = rf"""(?<=[:=>][\\"'`(\[{{]{{0,3}})[^{ENDS}(\[{{][^{ENDS}]{{2,}}[^{ENDS}.)\]}}]""" + PADDING
#: Elsewhere, at least 16 characters of a key's alphabet, a digit among them.
CANDIDATE = ASSIGNED + r"|(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{16,}" + PADDING
#: What assigns the next word: an assignment or a credential word at a word's end.
LEADING = r"""([:=>][\\"'`(\[{]*|(?i:pass(?:word|wd|phrase|code)?|pwd|token|secret|key|bearer|basic|credentials?|pin)["'`)]*(?: +(?:is|was))?) +"""
#: Documents from which a word is in the dictionary.
DICTIONARY_DOCS = 20
PIECE = r"[a-z]{4,12}"
NEIGHBOURS = 3
#: Characters that are read of each neighbouring word, and of what stands beside a candidate in its own word.
NEAR = 40
CONTEXT_FEATURES = 256
TREES = 40
TREE_DEPTH = 8
#: Labelled findings that the forest is trained on at most.
TRAINING_ROWS = 20_000


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, path, word, place, value, beside) for each candidate of each text.

    ``word`` is the place of its word among the text's words, and ``place`` its
    own among the candidates of that word: text without blanks is one word.
    """
    text = F.regexp_replace(F.regexp_replace("text", r"[\x09-\x0D]", " "), LEADING, "$1 =")
    found = docs.where(text.rlike(CANDIDATE)).select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.split(text, " +", -1).alias("words"))
    placed = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("word"), w.alias("whole"))), lambda x: x["whole"].rlike(CANDIDATE))
    rows = found.select("doc_id", "path", "words", F.explode(placed).alias("x")).select("doc_id", "path", "words", "x.*")
    start = F.greatest(F.lit(1), F.col("word") + 1 - NEIGHBOURS)
    before = F.transform(F.slice("words", start, F.col("word") + 1 - start), lambda w: F.concat(F.lit("<"), F.lower(F.right(w, F.lit(NEAR)))))
    after = F.transform(F.slice("words", F.col("word") + 2, F.lit(NEIGHBOURS)), lambda w: F.concat(F.lit(">"), F.lower(F.left(w, F.lit(NEAR)))))
    between = F.split("whole", CANDIDATE, -1)
    parts = F.arrays_zip(F.regexp_extract_all("whole", F.lit(CANDIDATE), F.lit(0)).alias("value"), between.alias("left"), F.slice(between, 2, F.size(between)).alias("right"))
    each = rows.select("doc_id", "path", "word", F.concat(before, after).alias("near"), parts.alias("parts"))
    each = each.select("doc_id", "path", "word", "near", F.posexplode("parts").alias("place", "part")).where("part.value is not null")
    left, right = F.lower(F.right("part.left", F.lit(NEAR))), F.lower(F.left("part.right", F.lit(NEAR)))
    frame = F.array(F.concat(F.lit("in "), left), F.concat(F.lit("to "), right), F.concat(F.lit("<"), F.regexp_extract(left, "([a-z_-]+)[^a-z]*$", 1)))
    beside = F.concat("near", frame, F.transform(F.split(F.lower("path"), "[^a-z]+"), lambda p: F.concat(F.lit("at "), p)))
    return each.select("doc_id", "path", "word", "place", "part.value", beside.alias("beside"))


def dictionary(docs: DataFrame, found: DataFrame, least: int = DICTIONARY_DOCS) -> DataFrame:
    """Pieces of candidates that at least ``least`` texts use as a word, counted over all texts."""
    pieces = written(found.select(F.explode(F.regexp_extract_all(F.lower("value"), F.lit(f"({PIECE})"))).alias("piece")).distinct(), "secret_pieces")
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^a-z]+"))).alias("piece"))
    return words.join(pieces, "piece", "left_semi").groupBy("piece").count().where(F.col("count") >= least).select("piece")


def described(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with the numbers that the forest reads."""
    value = F.col("value")
    changes = r"(?<=[0-9])(?=[^0-9])|(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])"
    known = written(words, "secret_words")
    rows = written(found.withColumn("finding", F.monotonically_increasing_id()), "secret_candidates")
    pieces = rows.select("finding", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(f"({PIECE})"))).alias("piece"))
    covered = pieces.join(known, "piece").groupBy("finding").agg(F.sum(F.length("piece")).alias("covered"))
    length = F.length(value)
    return (
        rows.join(covered, "finding", "left")
        .withColumn("length", length.cast("double"))
        .withColumn("transitions", F.regexp_count(value, F.lit(changes)) / length)
        .withColumn("digits", F.regexp_count(value, F.lit("[0-9]")) / length)
        .withColumn("coverage", F.coalesce("covered", F.lit(0)) / length)
        .drop("covered")
    )


def fit_forest(labelled: DataFrame, bound: int = TRAINING_ROWS) -> PipelineModel:
    """Train on described findings with a ``label`` (1.0 for a secret), at most about ``bound`` of them."""
    count = labelled.count()
    sample = labelled.where(F.pmod(F.xxhash64("finding"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, bound / max(1, count))))
    context = HashingTF(numFeatures=CONTEXT_FEATURES, binary=True, inputCol="beside", outputCol="context")
    features = VectorAssembler(inputCols=["length", "transitions", "digits", "coverage", "context"], outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=7, featureSubsetStrategy="0.3")
    return Pipeline(stages=[context, features, forest]).fit(sample)


def judged(model: PipelineModel, findings: DataFrame) -> DataFrame:
    """``findings`` with the forest's probability that each is a secret."""
    return model.transform(findings).withColumn("probability", vector_to_array("probability")[1])


def scan_secrets(docs: DataFrame, labelled_docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, word, place, value, probability, is_secret) for each candidate in ``docs`` (doc_id, text and the column ``path``).

    ``labelled_docs`` has the same columns and ``secret``: whether the
    candidates of its text are real. Both kinds are needed. Null and empty texts
    have no candidates; repeated rows give their findings again; an empty table
    gives an empty one.
    """
    found = written(candidates(docs, path), "secret_candidates")
    if found.isEmpty():
        return found.select("doc_id", "word", "place", "value", F.lit(0.0).alias("probability"), F.lit(False).alias("is_secret"))
    examples = candidates(labelled_docs.withColumn("doc_id", F.struct(F.col("doc_id"), F.col("secret"))), path)
    known = dictionary(docs, found.select("value").unionByName(examples.select("value")))
    training = described(examples, known).withColumn("label", F.col("doc_id.secret").cast("double"))
    model = fit_forest(training)
    found = judged(model, described(found, known))
    return found.select("doc_id", "word", "place", "value", "probability", (F.col("probability") >= 0.5).alias("is_secret"))
