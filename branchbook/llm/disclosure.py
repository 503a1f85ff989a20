"""Removal of personal data and of the words that give it away.

Addresses, card and phone numbers are found by their form.  Other words can reveal
the same persons, such as a name that stands beside one address time and again.  The
collection itself tells which: a word discloses an entity as far as the word's
presence makes the entity's more likely.  With N texts this is

    log2(N * both / (word * entity)) / log2(N / entity)

where ``word``, ``entity`` and ``both`` count the texts that have them.  It is 1 if
all texts with the word name the entity, and 0 if the word tells nothing.  Words above
one limit are replaced by their shape, words above a second one are removed.

Only built-in functions are used.  Texts are read three times.  They are shuffled only
if those with revealing words are too many to be sent to all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchbook.llm.tables import read_table, stored

# Forms of personal data.  A look behind the match starts each search at the first
# character of a run, and possessive repeats never try a run twice, so the time
# stays in proportion to the text.  ``\G`` is the end of the match before.
_MAILBOX = "[A-Za-z0-9._%+-]"
_DOMAIN = "[A-Za-z0-9-]"
EMAIL = rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_DOMAIN}++(?:\.{_DOMAIN}++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_TERM_START, _TERM_END = r"(?<![\p{L}\p{N}._%+@-])", r"(?![\p{L}\p{N}_%+@-]|\.[\p{L}\p{N}])"
TERM = _TERM_START + r"\p{L}{3,}+" + _TERM_END
KINDS = ("email", "ip", "card", "phone", "term")

_IP_IN_RANGE = r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|\z)){4}"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(number: Column) -> Column:
    """Every second digit from the right counts double, less 9 if that exceeds 9; the sum ends in 0."""
    backwards = F.split(F.reverse(number), "")
    doubled = F.transform(
        backwards, lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(F.translate(d, "0123456789", "0246813579").cast("int"))
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _is_valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(_IP_IN_RANGE)
    if kind == "card":
        return _passes_luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def matches(text: Column, kind: str, pattern: Column, reach: int, needs: str = "") -> Column:
    """All matches of ``pattern``, in order: (kind, number, gap, found, before, after).

    ``gap`` counts the characters since the match before.  ``before`` and ``after`` are
    up to ``reach`` characters of the text around, as far as the neighbouring matches.
    ``needs`` is a character without which there can be no match.
    """
    gaps = F.split(text, pattern, -1)

    def described(gaps: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, pattern, F.lit(0)),
            lambda found, k: F.struct(
                F.lit(KINDS.index(kind)).alias("kind"), k.alias("number"), F.length(F.get(gaps, k)).alias("gap"),
                found.alias("found"), F.right(F.get(gaps, k), F.lit(reach)).alias("before"),
                F.left(F.get(gaps, k + 1), F.lit(reach)).alias("after"),
            ),
        )

    # The one-element array names the gaps, so that the text is split once.
    every = F.flatten(F.transform(F.array(gaps), described))
    return F.when(F.contains(text, F.lit(needs)), every) if needs else every


def _spans(found: DataFrame, key: str) -> DataFrame:
    """``start`` and ``end`` of each match, in characters, from the gaps and matches before it."""
    sofar = Window.partitionBy(key, "m.kind").orderBy("m.number")
    end = F.sum(F.col("m.gap") + F.length("m.found")).over(sofar)
    return found.withColumn("end", end).withColumn("start", F.col("end") - F.length("m.found"))


def text_key(documents: DataFrame, id_column: str, text_column: str) -> Column:
    """A 128-bit key of the id and the text."""
    own = [F.col(id_column), F.col(text_column)]
    return F.concat_ws("-", F.xxhash64(F.lit(1), *own), F.xxhash64(F.lit(2), *own))


def personal_data(documents: DataFrame, id_column: str, text_column: str, reach: int) -> tuple[DataFrame, DataFrame]:
    """The rows (row, id, key), and the data found in them: (row, key, start, end, kind, entity, before, after)."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    every = F.concat(*[
        F.coalesce(matches(text, kind, F.lit(pattern), reach, needs), F.array())
        for kind, pattern, needs in (("email", EMAIL, "@"), ("ip", IP, "."), ("card", CARD, ""), ("phone", PHONE, "+"))
    ])
    rows = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
            text_key(documents, id_column, text_column).alias("key"), every.alias("matches"),
        ),
        "personal-data",
    )
    found = _spans(rows.select("row", "key", F.explode("matches").alias("m")), "row")
    valid = F.lit(False)
    for number, kind in enumerate(KINDS[:-1]):
        valid = F.when(F.col("m.kind") == number, _is_valid(kind, F.col("m.found"))).otherwise(valid)
    entity = F.when(F.col("m.kind") == 0, F.lower("m.found")).when(F.col("m.kind") == 1, F.col("m.found")).otherwise(_digits(F.col("m.found")))
    return rows.select("row", "id", "key"), found.where(valid).select(
        "row", "key", "start", "end", "m.kind", F.concat_ws(":", "m.kind", entity).alias("entity"), "m.before", "m.after"
    )


def terms_of(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def revealing_terms(
    documents: DataFrame, found: DataFrame, id_column: str, text_column: str, limit: float, contexts: float
) -> tuple[DataFrame, DataFrame]:
    """(term, disclosure) of the words that reveal an entity, and (key, term) for the texts that have them.

    A word counts as evidence only if it stands beside the entity in at least
    ``contexts`` different surroundings.  A surrounding is told by the smallest hash of
    its word pairs, which copies with small changes mostly share, and surroundings are weighed
    by entropy.  So any number of copies of one text counts as little more than one.
    """
    # A word cut by the edge of the window isn't one; a blank beyond a shorter window changes nothing.
    near = F.concat(F.regexp_replace("before", r"\A\S+", ""), F.lit(" "), F.regexp_replace("after", r"\S+\z", ""))
    onward = F.slice("terms", F.lit(2), F.greatest(F.size("terms"), F.lit(1)))
    context = F.array_min(F.zip_with("terms", onward, lambda term, after: F.xxhash64(term, after)))
    beside = found.select("row", "entity", terms_of(near).alias("terms")).select(
        "row", "entity", context.alias("context"), F.explode("terms").alias("term")
    )
    once = beside.groupBy("row", "entity", "term").agg(F.min("context").alias("context"))
    n = F.col("n")
    candidates = stored(
        once.groupBy("entity", "term", "context").agg(F.count("*").alias("n"))
        .groupBy("entity", "term").agg(F.sum("n").alias("both"), (F.log2(F.sum("n")) - F.sum(n * F.log2(n)) / F.sum("n")).alias("bits"))
        .where(F.col("bits") >= F.log2(F.lit(contexts)) - 1e-9),
        "candidate-terms",
    )
    texts = documents.select(
        text_key(documents, id_column, text_column).alias("key"), F.explode(terms_of(F.col(text_column))).alias("term")
    )
    places = stored(texts.join(candidates.select("term").distinct(), "term"), "term-places")
    with_term = places.groupBy("term").agg(F.count("*").alias("with_term"))
    with_entity = found.select("row", "entity").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    total = F.lit(documents.count())
    gain = F.log2(total * F.col("both") / F.col("with_term") / F.col("with_entity"))
    known = F.log2(total / F.col("with_entity"))
    terms = (
        candidates.join(with_term, "term").join(with_entity, "entity").where(F.col("with_entity") < total)
        .groupBy("term").agg(F.max(gain / known).alias("disclosure")).where(F.col("disclosure") >= limit)
    )
    terms = stored(terms, "revealing-terms")
    return terms, places.join(terms, "term").select("key", "term", "disclosure")


def disclosures(
    documents: DataFrame,
    generalise: float = 0.9,
    contexts: float = 3.0,
    reach: int = 120,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The rows (row, id, key), and all spans to be treated: (row, start, end, kind, disclosure).

    Positions count characters from 0, ``end`` is the first one after the span.  ``kind``
    is a place in ``KINDS``.  Personal data have disclosure 1.  Revealing words are
    treated wherever they stand, but not inside personal data.
    """
    rows, found = personal_data(documents, id_column, text_column, reach)
    _, places = revealing_terms(documents, found, id_column, text_column, generalise, contexts)
    # Stored, so that its size is known when Spark decides whether the texts must move to meet it.
    per_text = stored(
        places.groupBy("key").agg(F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias("terms")),
        "revealing-terms-by-text",
    )
    texts = documents.select(text_key(documents, id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    any_term = F.concat(F.lit(f"(?iu){_TERM_START}(?:"), F.array_join(F.map_keys("terms"), "|"), F.lit(f"){_TERM_END}"))
    words = (
        texts.join(per_text, "key").dropDuplicates(["key"])
        .select("key", "terms", F.explode(matches(F.col("text"), "term", any_term, 0)).alias("m"))
    )
    hits = (
        _spans(words, "key").withColumn("disclosure", F.try_element_at("terms", F.lower("m.found")))
        .where("disclosure is not null").select("key", "start", "end", "m.kind", "disclosure")
    )
    base = found.select("row", "start", "end", "kind", F.lit(1.0).alias("disclosure"))
    added = rows.join(hits, "key").select("row", "start", "end", "kind", "disclosure")
    inside = (added.row == base.row) & (added.start < base.end) & (base.start < added.end)
    return rows, base.unionByName(added.join(base, inside, "left_anti"))


def sanitised(documents: DataFrame, remove: float = 0.97, text_column: str = "text", **settings) -> DataFrame:
    """The documents with personal data and revealing words taken out of their text.

    Personal data give way to their kind, such as ``[email]``.  Revealing words are
    replaced by their shape (``Xxxx``), and removed from a disclosure of ``remove`` on.
    Null texts stay null; all other columns and repeated rows stay as they are.
    """
    id_column = settings.get("id_column", "doc_id")
    rows, spans = disclosures(documents, text_column=text_column, **settings)
    earlier = Window.partitionBy("row").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    pieces = spans.withColumn("from", F.coalesce(F.max("end").over(earlier), F.lit(0))).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "kind", "from", "disclosure"))).alias("spans")
    )
    per_text = stored(rows.join(pieces, "row").groupBy("key").agg(F.first("spans").alias("spans")), "spans-by-text")
    text = F.col("document")[text_column]
    labels = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def replaced(span: Column) -> Column:
        own = F.substring(text, span.start + 1, (span.end - span.start).cast("int"))
        shape = F.regexp_replace(F.regexp_replace(own, r"\p{Lu}", "X"), r"[\p{L}&&[^X]]", "x")
        label = F.when(span.kind < len(KINDS) - 1, F.get(labels, span.kind)).when(span.disclosure < remove, shape).otherwise("")
        kept = F.substring(text, span["from"] + 1, F.greatest(span.start - span["from"], F.lit(0)).cast("int"))
        return F.concat(kept, F.when(span.start >= span["from"], label).otherwise(""))

    rest = F.substring(text, F.array_max(F.transform("spans", lambda s: s.end)) + 1, F.length(text))
    clean = F.when(F.col("spans").isNull(), text).otherwise(F.concat(F.array_join(F.transform("spans", replaced), ""), rest))
    keyed = documents.select(F.struct("*").alias("document"), text_key(documents, id_column, text_column).alias("key"))
    return keyed.join(per_text, "key", "left").select(F.col("document").withField(text_column, clean).alias("document")).select("document.*")


def run_disclosures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document of the folder has personal data or words that reveal it.

    Spans are written as ``kind:start:end``, in order of start, then kind.
    """
    rows, spans = disclosures(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    listed = F.array_sort(F.collect_list(F.struct("start", "kind", "end")))
    by_row = spans.groupBy("row").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{kind}") for k, kind in enumerate(KINDS[:-1])], listed.alias("spans")
    )
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")

    spans = F.coalesce("spans", F.array())
    return rows.join(by_row, "row", "left").select(
        F.col("id").alias("doc_id"), *[F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS[:-1]],
        F.sha2(written(F.filter(spans, lambda s: s.kind < len(KINDS) - 1)), 256).alias("base_sha256"),
        written(spans).alias("spans"),
    )
