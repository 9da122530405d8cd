"""Secret scanning: pattern candidates, and a random forest that removes false findings.

Candidates are values assigned to a name that speaks of secrets, logins inside addresses, and long unbroken runs of
key characters that hold a digit or follow a word about secrets. Each gets its length, how often the kind
of character changes along it, its mix of characters, how much of it the corpus's own words cover, the file path
or source it came from and the words before it. A random forest trained on labelled findings decides which are
secrets. Where nobody has labelled any, it learns from practice findings: keys, passwords, code and prose made by rule.
Everything runs as column expressions and MLlib stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.text import stored

# A name that speaks of passwords or other secrets, with its sign, as far as the value or its quotation mark.
PASSWORD = r"(?i:passw|pass(?:phrase|code)|pwd|_pass(?![a-z]))"
SECRET_NAME = (r"(?=[AaBbCcPpSsTt][AaCcEeOoPpRrUuWw])(?i:secret(?!ar)|pass(?:w|phrase|code|(?![a-z]))|pwd|token(?!i[sz])|api.?key|access.?key|private|credential"
               r"|auth(?!or(?!i[sz])|en)|bearer)")
SIGN = (r"[A-Za-z0-9_.-]{0,40}+[\\\"'`\])]{0,4}[ \t]{0,20}(?:=>|:=|={1,3}|:(?!:|//))[ \t]{0,20}"
        r"(?i:(?:bearer|basic|token|digest)[ \t]+)?")
# Quoted values reach to their closing mark. Others end at white space, at the next name=, and before closing marks.
VALUE = (r"(?:\\\"[^\"\\\n]++|\"(?:[^\"\\\n]|\\.)++(?=\")|'(?:[^'\\\n]|\\.)++(?=')|`[^`\n]++(?=`)"
         r"|[\"'`]?(?:(?![\"'`,;.)}\]]{0,5}(?:\s|\z)|[\"'`][^A-Za-z0-9]|</?[A-Za-z]|[&,;][A-Za-z_][A-Za-z0-9_.-]{0,40}=)\S)++)")
# The user and password, or the key, between the slashes of an address and its @.
LOGIN = r"://(?:[^\s/?#@:\"<>]{0,200}:[^\s/?\"<>]{1,2000}|[^\s/?#@:\"<>]{1,2000})(?=@)"
# Other runs of 16 or more characters that keys, tokens, addresses and checksums are written with.
RUN = "[A-Za-z0-9_+/=.@:~-]"
CANDIDATE = (f"{SECRET_NAME}{SIGN}{VALUE}|{LOGIN}"
             f"|(?={RUN}{{16}})(?:(?!{SECRET_NAME}{SIGN}{VALUE}|{LOGIN}){RUN}){{16,}}+")
SECRET_START = rf"^(?:{SECRET_NAME}{SIGN}(?:\\?[\"'`])?|://(?:[^\s/?#@:\"<>]*:)?)"
# A name and its sign at the start of such a run, as in KEY=value; a value or the slashes of an address follow it.
NAME = r"^[A-Za-z_][A-Za-z0-9_.-]*[=:]+(?=[^=:])(?!//)"
ASSIGNED = r"[=:]\s*[\"'`]?\z"
TO_SECRET, TO_PASSWORD = (rf"{name}{SIGN}(?:\\?[\"'`])?\z" for name in (SECRET_NAME, PASSWORD))
IN_LOGIN, AS_LOGIN = r"://[^\s/?#@:\"<>]*:\z", r"://\z"
# Names about a secret rather than of one, and values that stand for one: switches, references and calls.
ABOUT_SECRET = r"(?i)(?:url|uri|type|name|count|limit|length|size|path|file|expir[a-z]*|ttl|id)[\"'`\])]*\s*[=:]+>?\s*[\"'`]?\z"
NO_VALUE = (r"^(?:(?i:true|false|null|none|nil|undefined|yes|no|required|optional)|[*.]+|[xX]+|<[^>]*>?|\$?\{.*|\$[A-Z_]+|[$%]\(.*"
            r"|[a-z_]+\.[A-Za-z0-9_.]+[(\[].*|get[A-Za-z_]*\(.*)$")
SECRET_WORDS = r"(?i)(secret|token|passw|pwd|api.?key|access.?key|private|credential|auth|bearer)"
HARMLESS_WORDS = r"(?i)(commit|sha\d*|md5|checksum|digest|hash|revision|uuid|guid|version|order|invoice|isbn|id\b|http|mail)"
TEST_PATHS = r"(?i)(test|example|sample|mock|fixture|doc)"
CONTEXT_CHARS = 40
SCHEME = r"(?i)(?:bearer|basic)[ \t]+\z"
# Beginnings that large services give to their keys, and of JSON web tokens.
KNOWN_KEY = r"^(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ)[A-Za-z0-9_.-]{12}"
TRAINING_FINDINGS = 20_000
MIN_PROBABILITY = 0.5
REDACTED = "[SECRET]"
MIN_WORD = 3  # shorter runs of letters stand in random keys by chance
FEATURES = ["length", "changes", "digit_share", "upper_share", "hex_share", "mark_share", "word_share", "secret_word",
            "to_secret", "to_password", "about_secret", "in_login", "as_login", "scheme", "harmless_word", "assigned", "quoted",
            "stand_in", "number", "address", "known_key", "test_path"]

# What practice findings are made of: parts of made-up words, names with their signs, and the kinds of value after them.
SYLLABLES = "ba con der el for ing ka lo men na or pre ra ser ti us ver".split()
SECRET_NAMES = ["secret", "token", "api_key", "apiKey", "AWS_SECRET_ACCESS_KEY", "access_key", "private_key", "auth",
                "client_secret", "The secret", "credential"]
PASSWORD_NAMES = ["password", "DB_PASSWORD", "passwd", "pwd", "passphrase", "db_pass"]
ABOUT_NAMES = ["token_url", "secret_name", "password_file", "token_id", "api_key_type", "password_length"]
HARMLESS_NAMES = ["commit", "sha256", "md5", "checksum", "digest", "revision", "uuid", "version", "order", "invoice", "id"]
OTHER_NAMES = ["see", "the", "of", "call", "and then", "x", "#"]
QUOTED, BARE, SPACED = [' = "', "='", ': "', '": "', " => '"], ["=", " = ", ": ", ":"], [" ", " is "]
STAND_INS = ["None", "null", "true", "false", "required", "****", "xxxxxxxx", "<password>", "${DB_PASSWORD}", "$TOKEN",
             "get_token()", "os.environ[", "config.get("]
PRACTICE = [  # label, kinds of value, names, signs
    (1, ["hex", "base64", "letters", "uuid", "password"], SECRET_NAMES, QUOTED),
    (1, ["hex", "base64", "uuid", "password"], SECRET_NAMES, BARE),
    (1, ["hex", "base64", "letters", "code", "password"], ["Authorization"], [": Bearer ", ": Basic "]),
    (1, ["password", "marked", "word", "words", "digits", "letters"], PASSWORD_NAMES, QUOTED),
    (1, ["password", "marked", "hex", "base64", "digits"], PASSWORD_NAMES, BARE),
    (1, ["password", "marked", "word", "hex", "base64"], ["postgres://user", "https://me", "redis://"], [":"]),
    (1, ["hex", "base64"], ["see https", "git+https"], ["://"]),
    (1, ["hex", "base64"], SECRET_NAMES, SPACED),
    (1, ["known"], OTHER_NAMES + SECRET_NAMES + HARMLESS_NAMES, QUOTED + BARE + SPACED),
    (0, ["word", "code"], SECRET_NAMES + PASSWORD_NAMES, BARE),
    (0, ["word", "code", "short"], SECRET_NAMES + PASSWORD_NAMES, BARE),
    (0, ["word", "words", "code"], SECRET_NAMES, QUOTED),
    (0, ["stand-in"], SECRET_NAMES + PASSWORD_NAMES, BARE + QUOTED),
    (0, ["digits", "address", "mail"], SECRET_NAMES, BARE + QUOTED),
    (0, ["word"], ["ssh", "git+ssh"], ["://"]),
    (0, ["hex", "base64", "uuid", "digits"], HARMLESS_NAMES, QUOTED + BARE + SPACED),
    (0, ["hex", "base64", "uuid", "digits", "address", "mail", "code"], OTHER_NAMES, QUOTED + BARE + SPACED),
    (0, ["hex", "word", "address", "digits", "code"], ABOUT_NAMES, QUOTED + BARE),
]


def _without(c: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(c, pattern, ""))


def _name(found: Column, before: Column) -> Column:
    """The part of a match that names its value. After a sign of its own, as in ``key = "a:b"``, a run is all value."""
    secret = F.regexp_extract(found, SECRET_START, 0)
    return F.when(secret != "", secret).when(before.rlike(ASSIGNED), "").otherwise(F.regexp_extract(found, NAME, 0))


def _tail(piece: Column) -> Column:
    return F.right(piece, F.lit(CONTEXT_CHARS))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    path_col: str | None = "source") -> DataFrame:
    """One row per candidate: doc_id, place (counted in the text), candidate, before (the text just ahead) and path.

    In ``KEY=value`` only the value is the candidate; the name and its sign belong to the text ahead.

    The pieces between candidates are what the same pattern splits the text into, so a text is read once and its
    pieces never grow with the number of candidates. Null texts have none.
    """
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    found = docs.where(F.col(text_col).rlike(CANDIDATE)).select(
        F.col(id_col).alias("doc_id"), path.alias("path"),
        F.regexp_extract_all(text_col, F.lit(CANDIDATE), 0).alias("found"),
        F.transform(F.split(text_col, CANDIDATE), _tail).alias("before"))
    each = found.select("doc_id", "path", F.posexplode(F.arrays_zip("found", "before")).alias("place", "x"))
    named = each.withColumn("name", _name(F.col("x.found"), F.col("x.before")))
    return (named.select("doc_id", "place", F.expr("substring(x.found, length(name) + 1)").alias("candidate"),
                         F.concat("x.before", "name").alias("before"), "path")
            .where(F.col("candidate").rlike("[0-9]") | _speaks_of_secrets(F.col("before"))))


def _speaks_of_secrets(before: Column) -> Column:
    return before.rlike(SECRET_WORDS) | before.rlike(TO_SECRET) | before.rlike(IN_LOGIN) | before.rlike(AS_LOGIN)


def corpus_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word): lower-case words of letters only that stand by themselves in two or more texts."""
    marks = "\t\n\r.,;:!?()"
    apart = F.split(F.translate(F.lower(text_col), marks, " " * len(marks)), " ")
    each = docs.select(F.explode(F.array_distinct(apart)).alias("word")).where(F.length("word") >= MIN_WORD)
    return each.groupBy("word").agg(F.count("*").alias("n")).where((F.col("n") > 1) & F.col("word").rlike(r"^\p{L}++$")).select("word")


def measure_coverage(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add word_share: the share of a candidate's characters in runs of letters that are words.

    ``camelCase`` and ``snake_case`` count as two runs each. Equal candidates are measured once.
    """
    runs = F.regexp_extract_all("candidate", F.lit(r"\p{Lu}?\p{Ll}++|\p{Lu}++"), 0)
    each = found.select("candidate").distinct().select("candidate", F.explode(runs).alias("run"))
    covered = (each.where(F.length("run") >= MIN_WORD).join(words, F.lower("run") == F.col("word"))
               .groupBy(F.col("candidate").alias("c")).agg(F.sum(F.length("run")).alias("covered")))
    share = F.coalesce(F.col("covered") / F.length("candidate"), F.lit(0.0))
    return found.join(covered, F.col("candidate") == F.col("c"), "left").select(*found.columns, share.alias("word_share"))


def describe_candidates(found: DataFrame) -> DataFrame:
    """Add the forest's other features to rows with candidate, before, path and word_share."""
    c, before = F.col("candidate"), F.coalesce("before", F.lit(""))
    size = F.length(c)
    kinds = F.translate(F.lower(c), "abcdefghijklmnopqrstuvwxyz0123456789", "a" * 26 + "0" * 10)
    flag = lambda x: F.coalesce(x, F.lit(False)).cast("double")
    return found.select(
        "*", size.cast("double").alias("length"),
        (F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) / size).alias("changes"),
        (1 - _without(c, "[0-9]") / size).alias("digit_share"), (1 - _without(c, "[A-Z]") / size).alias("upper_share"),
        (1 - _without(c, "[0-9a-fA-F]") / size).alias("hex_share"),
        (1 - _without(c, "[^A-Za-z0-9]") / size).alias("mark_share"),
        flag(before.rlike(SECRET_WORDS)).alias("secret_word"), flag(before.rlike(TO_SECRET)).alias("to_secret"),
        flag(before.rlike(TO_PASSWORD)).alias("to_password"), flag(before.rlike(ABOUT_SECRET)).alias("about_secret"),
        flag(before.rlike(IN_LOGIN)).alias("in_login"), flag(before.rlike(AS_LOGIN)).alias("as_login"),
        flag(before.rlike(SCHEME)).alias("scheme"), flag(before.rlike(HARMLESS_WORDS)).alias("harmless_word"),
        flag(before.rlike(ASSIGNED)).alias("assigned"), flag(before.rlike(r"[\"'`]\z")).alias("quoted"),
        flag(c.rlike(NO_VALUE)).alias("stand_in"), flag(c.rlike(r"^[0-9.:/-]++$")).alias("number"),
        flag(c.rlike(r"://|@[A-Za-z0-9-]++\.")).alias("address"), flag(c.rlike(KNOWN_KEY)).alias("known_key"),
        flag(F.col("path").rlike(TEST_PATHS)).alias("test_path"))


def practice_findings(spark: SparkSession, findings: int = TRAINING_FINDINGS) -> DataFrame:
    """Made-up findings with candidate, before, path, word_share and label, for a corpus without reviewed ones.

    Every row of ``PRACTICE`` gives the same share of them. The same number always gives the same findings.
    """
    number = lambda k, n: F.pmod(F.xxhash64("id", F.lit(k)), n)
    pick = lambda k, options: F.get(options, number(k, F.size(options)).cast("int"))
    part = lambda field: F.get(F.lit([row[field] for row in PRACTICE]), F.col("rule"))
    word = lambda k: F.concat(*[pick(f"{k}{i}", F.lit(SYLLABLES)) for i in "ab"],
                              F.when(number(k, F.lit(2)) == 0, pick(f"{k}c", F.lit(SYLLABLES))).otherwise(""))
    cut = lambda c, k, low, high: F.substring(c, F.lit(1), (number(k, F.lit(high - low + 1)) + low).cast("int"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.translate(F.base64(F.unhex(digest)), "=\r\n", "")
    digits = F.translate(digest, "abcdef", "")
    password = F.concat(F.when(number("case", F.lit(2)) == 0, F.initcap(word("p"))).otherwise(word("p")), cut(digits, "n", 1, 4))
    first = F.when(number("class", F.lit(3)) == 0, F.initcap(word("a"))).otherwise(word("a"))
    joined = F.concat(first, pick("join", F.lit(["_", ".", "-", "(", ""])), F.initcap(word("b")))
    values = {
        "hex": cut(digest, "hex", 16, 64), "base64": cut(mixed, "base64", 16, 43),
        "letters": cut(F.translate(mixed, "0123456789+/", "qwrtzpsdfghj"), "letters", 10, 40),
        "uuid": F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        "password": password, "marked": F.when(number("spread", F.lit(2)) == 0, F.array_join(F.split(word("p"), "(?<=[aeiou])"), "%")).otherwise(
            F.concat(F.translate(password, "aeos", "@#$!"), pick("mark", F.lit(["!", "#", "&x", "%"])))),
        "digits": cut(digits, "digits", 1, 20), "word": word("w"), "short": F.concat(cut(word("w"), "short", 1, 4), pick("end", F.lit(["", "):", ")", "]:"]))), "words": F.concat(word("w"), F.lit(" "), word("v")),
        "code": F.when(number("lower", F.lit(2)) == 0, F.lower(joined)).otherwise(joined),
        "address": F.concat(F.lit("https://"), word("h"), F.lit(".org/"), word("i"), F.lit("/"), cut(digits, "a", 1, 6)),
        "mail": F.concat(word("m"), cut(digits, "m", 1, 3), F.lit("@"), word("o"), F.lit(".org")),
        "stand-in": pick("stand-in", F.lit(STAND_INS)),
        "known": F.concat(pick("known", F.lit(["AKIA", "ghp_", "sk-", "AIza", "xoxb-", "eyJ"])),
                          cut(F.translate(mixed, "+/", "ab"), "known-size", 16, 40)),
    }
    value = F.coalesce(*[F.when(F.col("kind") == kind, made) for kind, made in values.items()])
    worded = F.col("kind").isin("word", "words", "code", "address", "mail", "password")
    # A corpus knows most words, but not all.
    known = F.when(worded, pick("share", F.lit([1.0, 1.0, 1.0, 0.5, 0.0]))).otherwise(0.0)
    paths = F.when(F.col("label") == 1, F.lit(["src/main", "web", "tests/a", "app", "lib"])).otherwise(F.lit(["src/main", "web", "tests/a", "docs/b"]))
    made = (spark.range(findings).withColumn("rule", (F.col("id") % len(PRACTICE)).cast("int"))
            .select("id", part(0).cast("double").alias("label"), pick("kind", part(1)).alias("kind"),
                    F.concat(pick("ahead", F.lit(["", "\n", "set ", "it was so. "])), pick("name", part(2)), pick("sign", part(3))).alias("before"))
            .select("id", "label", "kind", "before", value.alias("candidate"), pick("path", paths).alias("path")))
    return made.select("candidate", "before", "path", "label",
                       (known * _without(F.col("candidate"), r"[^\p{L}]") / F.length("candidate")).alias("word_share"))


def train_secret_filter(labelled: DataFrame, max_findings: int = TRAINING_FINDINGS, seed: int = 5) -> PipelineModel:
    """Fit the forest on findings with candidate, before, path, word_share and label (1 secret, 0 not).

    At most ``max_findings`` of each label are used, those with the smallest hash.
    """
    order = F.xxhash64("candidate", "before")
    columns = ["candidate", "before", "path", "word_share", "label"]
    picked = [labelled.where(F.col("label") == k).select(columns).orderBy(order, "candidate").limit(max_findings)
              for k in (0.0, 1.0)]
    rows = stored(describe_candidates(picked[0].union(picked[1])), "labelled-findings")
    forest = RandomForestClassifier(numTrees=40, maxDepth=10, seed=seed, featureSubsetStrategy="0.5", featuresCol="features", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def judge_candidates(found: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add probability and is_secret. Without a model nothing is known to be harmless, and every candidate counts."""
    if model is None:
        return found.withColumn("probability", F.lit(1.0)).withColumn("is_secret", F.lit(True))
    scored = model.transform(describe_candidates(found))
    probability = F.get(vector_to_array("probability"), F.lit(1))
    return (scored.withColumn("probability", probability)
            .select(*found.columns, "probability", (F.col("probability") >= MIN_PROBABILITY).alias("is_secret")))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate of ``docs`` with its word_share, probability and verdict.

    ``labelled`` holds reviewed findings: candidate, before, path and label. Without it the forest learns from
    ``practice_findings``. Null and empty texts have no candidates, and rows that repeat an id give theirs once each.
    """
    words = stored(corpus_words(docs), "corpus-words")
    found = stored(measure_coverage(stored(find_candidates(docs), "secret-candidates"), words), "secret-coverage")
    if labelled is None:
        return judge_candidates(found, train_secret_filter(practice_findings(docs.sparkSession)))
    examples = measure_coverage(labelled, words)
    kinds = examples.select("label").distinct().count()
    return judge_candidates(found, train_secret_filter(examples) if kinds == 2 else None)


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The documents table with every secret replaced by ``[SECRET]``; documents without one stay as they are.

    Null texts stay null. Of rows that repeat an id, each loses what was found in any of them at the same place.
    """
    secrets = stored(scan_secrets(docs, labelled).where("is_secret").select("doc_id", "place").distinct(), "secrets")
    places = secrets.groupBy(F.col("doc_id").alias("secret_doc")).agg(F.collect_list("place").alias("places"))
    text = F.col("doc.text")
    pieces, found = F.split(text, CANDIDATE, -1), F.regexp_extract_all(text, F.lit(CANDIDATE), 0)
    hidden = lambda x: F.concat(_name(x["f"], _tail(x["p"])), F.lit(REDACTED))
    rebuilt = F.array_join(F.transform(
        F.arrays_zip(pieces.alias("p"), found.alias("f")),
        lambda x, i: F.concat(x["p"], F.when(F.array_contains("places", i), hidden(x)).otherwise(F.coalesce(x["f"], F.lit(""))))), "")
    # As one column, the document's own columns cannot clash with those joined to them.
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(places, F.col("doc.doc_id").eqNullSafe(F.col("secret_doc")), "left")
    clean = F.when(F.col("places").isNull(), text).otherwise(rebuilt)
    return joined.select(*[(clean if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])
