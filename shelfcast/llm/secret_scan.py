"""Finding credentials in texts, with a random forest against false alarms.

A pattern finds every run of characters that could be a key, token or password
hash, and every value assigned to a credential name, however short.  Most of them are
harmless: numbers, identifiers, checksums, addresses, placeholders.  A
random forest tells them apart by the value's length, its changes between kinds of
characters, the part of it that dictionary words cover, the path it stands in, and
the words around it.  The forest learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import as_rows, stored, words

#: Characters of context on each side.
CONTEXT = 40
NAMES = (r"(?i)(token|secret|pass(?:w|phrase|code)|pwd|credential|bearer|auth(?!ors?\b|orit)|api.?key|access.?key|"
         r"private.?key)")
#: Runs of 16 or more characters of keys and hashes, with a digit.
RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}"
#: The end of an assignment; quick to refute, so it is looked for before the name.
ASSIGNED = r"[=:]>?[ \t]{0,20}(?i:(?:bearer|basic)[ \t])?[\"'`]?"
#: A value assigned to a credential name: all between its quotes, or up to a space or the next parameter of an address.
NAMED = (rf"(?<=[\s=:>\"'`])(?=[^\s\"'`])(?<={ASSIGNED})"
         rf"(?<=(?:{NAMES})[\w.-]{{0,20}}[\"'`\])]{{0,2}}(?:[ \t]?:[ \t]?\w{{1,20}})?[ \t]{{0,20}}[=:]?{ASSIGNED})"
         r"(?!(?i:bearer|basic)[ \t]|\w{1,20}[ \t]=[ \t])"  # a scheme or a type, with the value behind it
         r"(?:(?<=\")[^\"\r\n]+(?=\")|(?<=')[^'\r\n]+(?=')|(?<=`)[^`\r\n]+(?=`)|"
         r"[^\s\"'`.,;)\]}][^\s\"'`&]*(?:&(?!\w+=)[^\s\"'`&]*){0,20}(?<![.,;)\]}]))")
#: A private key in its armour, all lines.
ARMOURED = (r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----(?:[^-]++|-(?!----))*+"
            r"-----END [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----")
CANDIDATE = f"{ARMOURED}|{NAMED}|{RUN}"
#: Stands for an earlier candidate in the context of a later one.
GAP = "\0"
#: Values that stand for a credential kept elsewhere or yet to be filled in.
PLACEHOLDER = (r"(?i)^(none|null|nil|true|false|undefined|required|optional|str|string|text|bearer|basic|changeme|"
               r"redacted|hidden|(.)\2*)$|^your\b|^[$%]?[{<%\[]|^\$[A-Z_]+$|\w[(\[]|^[a-z_]+\.[a-z_.]+$")
HARMLESS = r"(?i)(commit|sha\d|checksum|digest|md5|uuid|hash|revision|example|test|card|phone|account)"
#: A credential name, unless an earlier candidate has it and this one is called something harmless.
OWN_NAME = rf"{NAMES}(?![\s\S]*\x00[\s\S]*{HARMLESS})"
FEATURES = ["length", "changes", "digits", "capitals", "variety", "covered", "slashes", "named", "harmless",
            "assigned", "quoted", "placeholder"]


def frequent_words(docs: DataFrame, text: str = "text", size: int = 500) -> list[str]:
    """The most frequent words of three letters or more over all texts."""
    word = docs.select(F.explode(words(F.col(text))).alias("word")).select(F.lower("word").alias("word"))
    counted = word.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("word").rlike("^[a-z]{3,}$"))
    return [r["word"] for r in counted.orderBy(F.desc("n"), "word").limit(size).collect()]


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's features to findings with ``value``, ``before``, ``after`` and ``path``."""
    value, before = F.col("value"), F.col("before")
    n = F.length(value)
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, "")) / n

    def holds(text: Column, pattern: str) -> Column:
        return text.rlike(pattern).cast("double")

    path = F.coalesce(F.col("path"), F.lit(""))
    return findings.withColumns({
        "length": n.cast("double"),
        "changes": F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / n,
        "digits": share("[^0-9]"), "capitals": share("[^A-Z]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))).cast("double"),
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), known, "")) / n,
        "slashes": F.regexp_count(F.concat(F.regexp_extract(before, r"(\S*)$", 1), value), F.lit("/")).cast("double"),
        "named": holds(F.concat(before, F.regexp_extract(value, "^-----BEGIN [A-Z ]+", 0)), OWN_NAME),
        "harmless": holds(F.concat(before, F.lit(" "), path), HARMLESS),
        "assigned": holds(before, r"[=:]\s*[\[({]?\s*[\"'`]?$"), "quoted": holds(before, r"[\"'`]$"),
        "placeholder": holds(value, PLACEHOLDER)})


def example_findings(spark: SparkSession, dictionary: list[str], size: int = 3000) -> DataFrame:
    """Labelled findings to start with: ``value``, ``before``, ``after``, ``path`` and ``secret`` (0 or 1).

    All of them are made up.  Half are keys, passwords and passphrases of usual
    forms where code and configuration keep them; the others are numbers, checksums,
    identifiers, addresses, placeholders and ordinary words.
    """
    number = F.col("id")

    def pick(choices: list[str], seed: int) -> Column:
        options = F.array(*[F.lit(c) for c in choices])
        return F.get(options, F.pmod(F.xxhash64(number, F.lit(seed)), F.lit(len(choices))).cast("int"))

    filler = dictionary[:30] or ["the", "and"]
    word = [pick(filler, i) for i in range(4)]
    hexed = F.sha2(number.cast("string"), 256)
    mixed = F.translate(F.base64(F.unhex(hexed)), "=", "")
    digits = F.translate(hexed, "abcdef", "")
    letters = F.translate(hexed, "0123456789", "ghiklmnprt")
    some = F.pmod(F.xxhash64(number, F.lit(10)), F.lit(8)).cast("int")

    def part(text: Column, start: int, least: int) -> Column:
        return F.substring(text, F.lit(start), F.lit(least) + some)

    keys = [F.substring(hexed, 1, 40), F.substring(hexed, 1, 32), F.upper(F.substring(hexed, 1, 40)),
            F.concat(F.substring(mixed, 1, 39), F.lit("7")),
            F.concat(F.upper(F.substring(hexed, 1, 20)), F.lit("7")),
            part(mixed, 1, 6), part(letters, 1, 6), F.concat(part(letters, 1, 4), F.substring(digits, 1, 2)),
            F.concat(part(mixed, 1, 5), pick(["!", "$", "@", "#1"], 11), F.substring(letters, 20, 2)),
            F.concat_ws("-", part(letters, 1, 3), F.substring(letters, 12, 5), part(letters, 20, 4),
                        F.substring(letters, 35, 6)),
            F.concat_ws(" ", part(letters, 1, 3), F.substring(letters, 12, 5), part(letters, 20, 4)),
            F.concat_ws("-", *word),
            F.concat(F.lit("-----BEGIN PRIVATE KEY-----\n"), F.array_join(F.array_repeat(mixed, 20), "\n"),
                     F.lit("\n-----END PRIVATE KEY-----")),
            F.concat(F.lit("eyJ"), F.substring(mixed, 1, 33), F.lit(".eyJ"), mixed, F.lit("."), mixed),
            F.concat(mixed, F.substring(mixed, 1, 21))]
    places = ['token = "', 'TOKEN = "', "api_key: ", 'password="', "secret = '", "Authorization: Bearer ",
              "Authorization: Basic ", "access_key=",
              'name@example.org token = "', 'api_keys = ["', "tokens: [", "-----BEGIN PRIVATE KEY-----\n"]

    def other(value: Column, before: Column | str) -> Column:
        return F.struct(value.alias("value"), (F.lit(before) if isinstance(before, str) else before).alias("before"))

    others = [
        other(F.substring(digits, 1, 16), F.concat(word[0], F.lit(" "))),
        other(F.substring(digits, 1, 16), F.concat(word[0], F.lit(' = "'))),
        other(F.substring(hexed, 1, 40), pick(["commit ", "sha1 ", 'checksum = "', "revision: "], 5)),
        other(F.regexp_replace(F.substring(hexed, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
              pick(["uuid ", "request ", 'id="'], 6)),
        other(F.concat_ws("-", *word, F.lit("long-name-1")), F.concat(word[1], F.lit(" "))),
        other(F.concat(F.lit("/"), F.concat_ws("/", *word), F.lit("/index/"), F.substring(digits, 1, 5)),
              "https://example.org"),
        other(F.concat(F.lit("xxxxxxxxxxxxxxxxxxxxxxx"), F.substring(digits, 1, 1)), pick(places, 7)),
        other(F.lit("2024-01-31_10-15-00"), F.concat(word[2], F.lit(" "))),
        other(F.substring(digits, 1, 16), F.concat(F.lit(f'token = "{GAP}" '), word[0], F.lit(" "))),
        other(word[0], pick(places, 12)),
        other(pick(["None", "null", "true", "required", "optional", "string", "changeme", "********", "xxxxxxxx",
                    "${PASSWORD", "$TOKEN", "<password>", "{{ secret", "your-password-here", "your token", "get_token(",
                    'os.environ["KEY', "settings.secret_key", "config.token"], 13), pick(places, 14)),
        other(F.substring(digits, F.lit(1), 1 + F.pmod(some, F.lit(4))),
              pick(["tokens: ", "max_tokens=", "token = "], 15))]
    secret = F.pmod(number, F.lit(2)) == 1
    kind = F.xxhash64(number, F.lit(8))
    harmless = F.get(F.array(*others), F.pmod(kind, F.lit(len(others))).cast("int"))
    return spark.range(size).select(
        F.when(secret, F.get(F.array(*keys), F.pmod(kind, F.lit(len(keys))).cast("int")))
        .otherwise(harmless["value"]).alias("value"),
        F.concat(word[3], F.lit(" "), F.when(secret, pick(places, 9)).otherwise(harmless["before"])).alias("before"),
        F.lit('" ').alias("after"), F.lit(None).cast("string").alias("path"), secret.cast("int").alias("secret"))


def train(findings: DataFrame, dictionary: list[str], trees: int = 30, depth: int = 8) -> PipelineModel:
    """Fit the forest to labelled findings (see :func:`example_findings`)."""
    forest = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(
        with_features(findings.dropna(subset=["value", "before", "secret"]), dictionary))


def _parts(text: Column) -> tuple[Column, Column]:
    """The candidates of a text, and the text before, between and after them."""
    return F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.split(text, CANDIDATE)


def _evaluated(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once for each row.

    A lambda that uses a column added by ``withColumns`` may get its expression instead
    and work it out for every element.
    """
    one = F.explode(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
    return rows.select("*", one.alias("_one")).select(*rows.columns, "_one.*")


#: Lengths are summed in blocks of so many candidates, so that no sum runs over a whole text.
BLOCK = 256


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0).cast("bigint"), lambda a, n: a + n)


def _located(rows: DataFrame) -> DataFrame:
    """Add ``_items``: each candidate of ``_found`` with its number, place and context.

    The text before it is cut to its end, with ``GAP`` in place of earlier candidates.
    Candidates with only signs and spaces between them are parts of one key or items of
    one list, so they share what stands before the first.  The work for a text grows
    with its candidates, however many it has.
    """
    n = F.size("_found")
    numbers = F.sequence(F.lit(0), n - 1)
    rows = _evaluated(
        rows, _size=F.zip_with("_rest", "_found", lambda r, f: F.length(r) + F.coalesce(F.length(f), F.lit(0))),
        _tail=F.transform("_rest", lambda r: F.right(r, F.lit(CONTEXT))),
        _head=F.filter(numbers, lambda i: (i == 0) | F.get("_rest", i).rlike(r"[\p{L}\p{N}]")))
    rows = _evaluated(rows, _block=F.transform(F.sequence(F.lit(0), (n / BLOCK).cast("int")), lambda b: _total(
        F.slice("_size", b * BLOCK + 1, F.lit(BLOCK)))))
    rows = _evaluated(rows, _offset=F.transform("_block", lambda _, b: _total(F.slice("_block", F.lit(1), b))))

    def item(i: Column, head: Column) -> Column:
        block = (i / BLOCK).cast("int")
        start = (F.get("_offset", block) + _total(F.slice("_size", block * BLOCK + 1, i % BLOCK))
                 + F.length(F.get("_rest", i)))
        first = F.greatest(head - CONTEXT, F.lit(0))
        before = F.array_join(F.slice("_tail", first + 1, head - first + 1), GAP)
        return F.struct(i.alias("number"), F.get("_found", i).alias("value"), start.alias("start"),
                        F.right(before, F.lit(CONTEXT)).alias("before"),
                        F.left(F.get("_rest", i + 1), F.lit(CONTEXT)).alias("after"))

    items = F.flatten(F.transform("_head", lambda head, k: F.transform(
        F.sequence(head, F.coalesce(F.get("_head", k + 1), n) - 1), lambda i: item(i, head))))
    return rows.withColumn("_items", items)


def scan(docs: DataFrame, model: PipelineModel, dictionary: list[str], text: str = "text", path: str | None = None,
         threshold: float = 0.5, keep_columns: list[str] | None = None) -> DataFrame:
    """Every candidate in every text, judged.

    Returns the row as ``doc`` with ``number`` (from 0, within the text), ``start``
    (code points before the candidate), ``value``, ``probability`` and ``secret``.  ``path`` names a
    column that says where the text is from.  Null and empty texts and texts
    without candidates give no rows; repeated rows are scanned one by one.
    ``keep_columns`` limits what ``doc`` carries to the result.
    """
    content = F.coalesce(F.col("doc")[text], F.lit(""))
    found, rest = _parts(content)
    rows = _evaluated(as_rows(docs), _found=found, _rest=rest)
    source = F.col("doc")[path] if path else F.lit(None).cast("string")
    rows = rows.filter(F.size("_found") > 0).withColumn("path", source)
    if keep_columns is not None:
        rows = rows.withColumn("doc", F.struct(*[F.col("doc")[c].alias(c) for c in keep_columns]))
    listed = _located(rows).select("doc", "path", F.explode("_items").alias("_item")).select("doc", "path", "_item.*")
    judged = model.transform(with_features(listed, dictionary))
    probability = F.get(vector_to_array("probability"), F.lit(1))
    return judged.select("doc", "number", "start", "value", probability.alias("probability"),
                         (probability >= threshold).alias("secret"))


def redact(docs: DataFrame, model: PipelineModel, dictionary: list[str], text: str = "text", path: str | None = None,
           threshold: float = 0.5, mark: str = "[secret]") -> DataFrame:
    """The rows of ``docs`` as ``doc`` with ``mark`` in place of each secret in their text.

    Texts without secrets stay as they are, null ones too.
    """
    rows = stored(as_rows(docs), "texts", row_id="row")
    source = F.col("doc")[path] if path else F.lit("")
    given = rows.select("row", F.col("doc")[text].alias("text"), source.alias("path"))
    found = scan(given, model, dictionary, path="path", threshold=threshold, keep_columns=["row"]).filter("secret")
    secrets = found.groupBy(F.col("doc.row").alias("row")).agg(F.sort_array(F.collect_list("number")).alias("secrets"))
    content = F.col("doc")[text]
    values, rest = _parts(F.when(F.col("secrets").isNotNull(), content))
    # Texts and candidates in turn; a secret's number tells where the pieces are parted.
    pieces = F.flatten(F.zip_with(rest, values, lambda r, v: F.array(r, F.coalesce(v, F.lit("")))))
    rows = _evaluated(rows.join(secrets, "row", "left"), pieces=pieces)

    def between(last: Column, secret: Column) -> Column:
        return F.array_join(F.slice("pieces", 2 * last + 3, 2 * (secret - last) - 1), "")

    ends = F.concat("secrets", F.array((F.size("pieces") / 2).cast("int")))
    kept = F.transform(ends, lambda end, k: between(F.coalesce(F.get("secrets", k - 1), F.lit(-1)), end))
    return rows.select(F.col("doc").withField(
        text, F.when(F.col("secrets").isNull(), content).otherwise(F.array_join(kept, mark))).alias("doc"))
