"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

A candidate is a long run of key-like characters with a digit in it, a quoted value
that something is set to, or whatever a password, token or key is said to be.  The forest judges each by its length, its
changes between kinds of characters, how much of it is made of dictionary words,
the path that its text came from and the words beside it.  It is trained on
labelled findings; without any of one's own, ``example_findings`` makes some by
rule.  Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RUN = "[A-Za-z0-9_+/.-]"
#: Names of settings whose value is a secret, quoted or not.
SECRET_NAMES = "passw(?:or)?d|passwort|passphrase|pwd|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|credential"
CANDIDATE = (
    rf"(?<=[=: ])(?<=(?i:{SECRET_NAMES})[A-Za-z0-9_-]{{0,12}} ?[=:] {{0,2}})[^\s\"'<>,;]{{6,}}+"  # a value set to such a name
    rf"|(?<!{RUN})(?=[A-Za-z_+/.-]*+[0-9]){RUN}{{12,}}+={{0,2}}"  # a whole run that holds a digit
    r"|(?<=[=:] {0,2}[\"'])[^\"'\s]{8,}+(?=[\"'])"  # a quoted value
)
BESIDE = 40  # characters before and after a candidate that are looked at
MASK = "[SECRET]"
EXAMPLES = 6000
TREES, DEPTH = 24, 7

#: Words that say that a secret follows.
SECRET_WORDS = "token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer"
#: Words that say that a fingerprint, number or name follows.
HARMLESS_WORDS = "sha-?[0-9]|md5|checksum|digest|commit|revision|uuid|guid|integrity|etag|version|build|order|invoice|file|image|http"
#: Parts of paths that hold examples rather than live settings.
EXAMPLE_PATHS = "test|example|sample|fixture|mock|doc|tutorial"
#: Frequent parts of names in code, settings and addresses.
DICTIONARY = (
    "access account address admin agent amount array async author backup banner basic batch board branch buffer build button "
    "cache camera change channel check class client cloud code color column commit company config connect content control count create current "
    "data date debug default delete demo design detail device domain download edit element email enable error event example export field file "
    "filter folder font format frame function game global group handle header help home host image import index info input install item key "
    "label language layer level library license light link list local lock login mail main manager master match media member memory menu message "
    "method mobile mode model module name network news node note number object office online open option order output owner package page panel "
    "parent part path phone place plugin policy price print private process product profile project public query queue random read record "
    "region release report request required reset result role root route rule sample schema screen script search secure select server service "
    "session setting share source start state status store string style support system table target task team test text theme time title type "
    "update upload user value version video view web window word write"
).split()
FEATURES = [
    "length", "changes", "kinds", "variety", "digits", "coverage", "shape", "secret_word", "harmless_word", "in_address", "set_to", "example_path",
]


def _share(text: Column, pattern: str) -> Column:
    """Share of the characters that the pattern's matches make up."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))


def with_features(findings: DataFrame) -> DataFrame:
    """Add the columns in ``FEATURES`` to ``candidate``, ``before``, ``after`` and ``path``."""
    text, lower = F.col("candidate"), F.lower("candidate")
    before, path = F.lower("before"), F.lower(F.coalesce("path", F.lit("")))
    runs = text
    for pattern, kind in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), ("[^A-Za-z0-9]+", "-")):
        runs = F.regexp_replace(runs, pattern, kind)
    yes = lambda condition: condition.cast("double")
    last_words = F.regexp_extract(before, r"(\S*\s*\S*\s*\S*)$", 1)
    uuid = text.rlike("^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")
    name = text.rlike(r"[/.].*[/.]|\.[a-z]{2,4}$")
    return findings.withColumns(
        {
            "length": F.length(text).cast("double"),
            "changes": (F.length(runs) - 1) / F.greatest(F.length(text), F.lit(1)),
            "kinds": F.size(F.array_distinct(F.split(runs, ""))).cast("double"),
            "variety": F.size(F.array_distinct(F.split(text, ""))).cast("double"),
            "digits": _share(text, "[0-9]+"),
            "coverage": _share(lower, "|".join(DICTIONARY)),
            "shape": F.when(uuid, 1.0).when(name, 2.0).when(text.rlike("^[0-9.+/-]+$"), 3.0).otherwise(0.0),
            "secret_word": yes(last_words.rlike(SECRET_WORDS)),
            "harmless_word": yes(last_words.rlike(HARMLESS_WORDS)),
            "in_address": yes(before.rlike("[@/.]$") | F.col("after").rlike("^[@(]")),
            "set_to": yes(before.rlike("[=:]\\s*[\"']?$")),
            "example_path": yes(path.rlike(EXAMPLE_PATHS)),
        }
    )


def example_findings(spark: SparkSession, count: int = EXAMPLES) -> DataFrame:
    """Made-up labelled findings: ``candidate, before, after, path, is_secret``.

    Random keys are set to names of secrets or stand alone; the same kinds of
    characters also occur as checksums, ids, file names, addresses and numbers.
    """
    sha = lambda salt: F.sha2(F.concat(F.col("id").cast("string"), F.lit(salt)), 256)
    pick = lambda salt, *options: F.element_at(F.array(*map(F.lit, options)), F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))).cast("int") + 1)
    word = lambda salt: pick(salt, *DICTIONARY)
    number = lambda salt, digits: F.substring(F.translate(sha(salt), "abcdef", "123456"), 1, digits)
    hexes = F.substring(sha("h"), 1, 8 * pick("n", 3, 4, 5, 8))
    mixed = F.regexp_replace(F.substring(F.base64(F.unhex(sha("m"))), 1, pick("l", 16, 20, 24, 32, 40)), "^[+/]", "k")
    uuid = F.regexp_replace(F.substring(sha("u"), 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    password = F.concat(F.initcap(word("p")), number("p", 3), pick("q", "!", "#", "$", "x"), F.substring(sha("p"), 1, 4))
    phrase = F.concat(word("f"), word("g"), word("i"), F.substring(F.translate(sha("r"), "0123456789", "ghijklmnop"), 1, 4))
    short = F.concat(F.initcap(F.substring(F.translate(sha("s"), "0123456789", "ghijklmnop"), 1, pick("a", 4, 6, 7))), number("s", 1), pick("v", "!", "&3", "?x9", "$", ""))
    ordinary = F.substring(F.translate(sha("o"), "0123456789", "ghijklmnop"), 1, pick("b", 6, 7, 8, 9, 10, 11))
    named = F.concat(pick("w", "", "my_", "the ", "DB_"), pick("k", "token", "secret", "password", "PASSWORD", "pwd", "api_key"), pick("e", "=", ": ", " = "))
    keyed = F.concat(pick("w", "", "my_", "the ", "export ", "- "), pick("k", "token", "secret", "password", "api_key", "API-KEY", "access_key", "auth_token", "client_secret"), pick("e", " = \"", "=", ": ", "=\"", ": '"))
    harmless = F.concat(pick("w", "", "the ", "see "), pick("f", "sha256:", "md5 ", "commit ", "checksum: ", "digest = \"", "revision ", "etag: \"", "build "))
    plain = F.concat(word("b"), F.lit(" "), word("c"), F.lit(" "))
    file = F.concat(word("x"), pick("s", "/", "_", "-"), word("y"), pick("t", "_", "-", "."), number("f", 4), pick("g", ".png", ".com", ".txt", "", ".org"))
    kinds = [
        (hexes, keyed, True), (mixed, keyed, True), (password, keyed, True), (mixed, plain, True),
        (hexes, keyed, True), (F.concat(F.lit("key-"), mixed), plain, True),
        (phrase, named, True), (short, named, True), (F.concat(short, short), named, True), (ordinary, named, False), (word("u"), named, False),
        (hexes, harmless, False), (uuid, F.concat(plain, pick("i", "id=", "uuid: ", "")), False), (file, plain, False),
        (F.concat(word("d"), number("d", 2), F.lit(".example.com")), F.concat(plain, word("a"), F.lit("@")), False),
        (F.concat(word("r"), word("t"), pick("y", ".", "_", "-"), number("y", 2)), plain, False, "@mail.example.com"),
        (number("z", 16), plain, False), (F.concat(word("v"), F.lit("_"), word("o"), F.lit("_"), number("v", 2)), pick("j", "name: ", "password = ", "the ", "key = \""), False),
    ]
    chosen = F.element_at(
        F.array(
            *[
                F.struct(c.alias("candidate"), b.alias("before"), F.lit(s).alias("is_secret"), F.lit(" ".join(after)).alias("after"))
                for c, b, s, *after in kinds
            ]
        ),
        (F.col("id") % len(kinds)).cast("int") + 1,
    )
    after = F.when(F.col("found.before").rlike("[\"']$"), F.lit('" ')).otherwise(F.concat("found.after", F.lit(" ")))
    path = pick("path", "src/main.py", "deploy/settings.env", "web", "tests/test_login.py", "docs/example.md")
    return spark.range(count).select(chosen.alias("found"), path.alias("path")).select(
        "found.candidate", "found.before", after.alias("after"), "path", "found.is_secret"
    )


def train(findings: DataFrame) -> PipelineModel:
    """A random forest fitted on labelled findings; ``is_secret`` is the label."""
    labelled = with_features(findings).withColumn("label", F.col("is_secret").cast("double"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5).fit(vectors.transform(labelled))
    return PipelineModel([vectors, forest.copy()])  # a copy has no training summary, which tasks can't always be sent


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str | None = "source") -> DataFrame:
    """Every candidate of every text with what stands beside it, numbered within its text."""
    found = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.col(path) if path else F.lit(None)).cast("string").alias("path"),
        F.regexp_extract_all(F.col(text), F.lit(CANDIDATE), F.lit(0)).alias("found"),
        F.col(text).alias("text"),
    ).where(F.size("found") > 0)
    between = found.withColumn("parts", F.split("text", CANDIDATE, -1)).drop("text")
    beside = F.transform(
        "found",
        lambda c, i: F.struct(
            i.alias("number"),
            c.alias("candidate"),
            F.right(F.get("parts", i), F.lit(BESIDE)).alias("before"),
            F.left(F.get("parts", i + 1), F.lit(BESIDE)).alias("after"),
        ),
    )
    return between.select("doc_id", "path", F.inline(beside))


def scan(docs: DataFrame, model: PipelineModel, doc_id: str = "doc_id", text: str = "text", path: str | None = "source") -> DataFrame:
    """Judge every candidate: ``doc_id, path, number, candidate, before, after, probability, is_secret``.

    Null and empty texts have no candidates; repeated rows are judged each time.
    """
    judged = model.transform(with_features(find_candidates(docs, doc_id, text, path)))
    chance = F.get(vector_to_array("probability"), 1)
    columns = ["doc_id", "path", "number", "candidate", "before", "after"]
    return judged.select(*columns, chance.alias("probability"), (chance > 0.5).alias("is_secret"))


def mask_secrets(docs: DataFrame, model: PipelineModel, text: str = "text", path: str | None = "source") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; all rows and columns stay.

    A secret is masked wherever it occurs in its text.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", text))  # also tells documents without an id apart
    secrets = scan(keyed, model, "__key", text, path).where("is_secret").groupBy(F.col("doc_id").alias("__key"))
    secrets = secrets.agg(F.sort_array(F.collect_set("candidate"), asc=False).alias("__secrets"))
    masked = F.aggregate("__secrets", F.col(text), lambda t, s: F.replace(t, s, F.lit(MASK)))
    joined = keyed.join(secrets, "__key", "left")
    return joined.withColumn(text, F.when(F.col("__secrets").isNull(), F.col(text)).otherwise(masked)).select(*docs.columns)
