"""Replace personal data in texts by surrogates.

Every detected entity gets one made-up value of its own kind, derived from a
secret key: the same entity reads the same everywhere, two entities never share a
surrogate, and no surrogate is an entity of the corpus. A surrogate keeps its
entity's form: digits keep their grouping, letters their case, names their
gender and script.

People are found by their titles. Given and family names have surrogates of their own,
so "Mr. John Smith" and "Mr. Smith" stay one person, and other mentions of a name found
in a document are replaced there too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.session import checkpoint_dir

_TITLES = {"m": "Mr|Herr|Monsieur|Señor|Г-н", "f": "Mrs|Ms|Miss|Frau|Madame|Señora|Г-жа"}
_WORD = r"\p{Lu}[\p{L}'’]+(?:-\p{L}[\p{L}'’]+)*"
_INITIALS = r"(?:\p{Lu}\. ?)*"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Kinds of personal data, in the order in which they claim a stretch of text.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}(?!\w)",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])",
    "card": r"(?<![\w.-])\d{4}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?![\w-])",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\w)",
    "phone": r"(?<![\w+])(?:\+\d(?:[ .-]?\(?\d\)?){7,14}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w)",
    "name": rf"(?<!\w)(?:{_TITLES['m']}|{_TITLES['f']})\.? {_INITIALS}{_WORD}(?: {_INITIALS}{_WORD})?",
}
_NAMES = ("given m", "given f", "family")
#: Given names and syllables of family names, by gender and script.
_GIVEN = {"Latin m": "Adam Boris Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Marco Nils Oscar Paul",
          "Latin f": "Anna Berta Clara Diana Emma Flora Greta Helen Irma Julia Karin Laura Maria Nora Olga Paula",
          "Cyrillic m": "Адам Борис Виктор Глеб Денис Егор Захар Иван Кирилл Лев Марк Никита Олег Павел Роман Степан",
          "Cyrillic f": "Алла Белла Вера Галина Дарья Ева Зоя Инна Клара Лидия Мария Нина Ольга Полина Раиса Софья"}
_SYLLABLES = {"Latin": "ba be bo da de do ka ke ko la le lo ma me mo na", "Cyrillic": "ба бе бо да де до ка ке ко ла ле ло ма ме мо на"}


def _anything() -> str:
    # The back-reference in the card pattern counts groups, and it has the first.
    order = ["card", *[k for k in PATTERNS if k != "card"]]
    # No kind starts inside a word or with another character than these: one look rules out most places.
    return r"(?<![0-9A-Za-z])(?=[\w.+(Г-])(?:" + "|".join(PATTERNS[k] for k in order) + ")"


def kind_of(entity: Column) -> Column:
    found = F.lit("name")
    for kind in reversed([k for k in PATTERNS if k != "name"]):
        found = F.when(entity.rlike("^(?:" + PATTERNS[kind] + ")$"), kind).otherwise(found)
    return found


def _same(kind: Column, entity: Column) -> Column:
    """What all spellings of an entity have in common."""
    return (F.when(kind.isin("card", "phone"), F.regexp_replace(entity, r"\D", ""))
            .when(kind.isin(*_NAMES), entity).otherwise(F.lower(entity)))


def _draw(key: str, attempt: Column, place: Column | int, choices: int) -> Column:
    """A keyed pseudorandom number below ``choices`` for a place in an entity."""
    place = F.lit(place) if isinstance(place, int) else place
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "same", attempt.cast("string"), place.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % choices


def _letter(letters: str, key: str, attempt: Column, place: Column | int) -> Column:
    return F.substring(F.lit(letters), (_draw(key, attempt, place, len(letters)) + 1).cast("int"), F.lit(1))


def _surrogate(key: str, attempt: Column) -> Column:
    """A made-up value for ``same``, by ``kind``."""
    def remake(text: Column, letters: str) -> Column:
        return F.array_join(F.transform(F.split(text, ""), lambda c, k: F.when(
            c.rlike("[0-9]"), _letter("0123456789", key, attempt, k)).when(
            c.rlike("^\\p{L}$"), _letter(letters, key, attempt, k)).otherwise(c)), "")

    def word(words: str, place: int) -> Column:
        listed = words.split()
        return F.element_at(F.array(*map(F.lit, listed)), (_draw(key, attempt, place, len(listed)) + 1).cast("int"))

    def syllables(script: str, n: Column) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(1), n), lambda k: F.element_at(
            F.array(*map(F.lit, _SYLLABLES[script].split())), (_draw(key, attempt, k, 16) + 1).cast("int"))), "")

    def name(script: str) -> Column:
        # A further attempt adds a syllable, so distinct names never run out.
        given = F.when(F.col("kind") == "given f", word(_GIVEN[f"{script} f"], 0)).otherwise(word(_GIVEN[f"{script} m"], 0))
        return (F.when(F.col("kind") == "family", F.initcap(syllables(script, attempt.cast("int") + 4)))
                .when(attempt == 0, given).otherwise(F.concat(given, syllables(script, F.greatest(attempt, F.lit(1)).cast("int")))))

    cyrillic = F.col("same").rlike(r"^\p{IsCyrillic}")
    octets = F.concat_ws(".", *[(_draw(key, attempt, k, 254) + 1).cast("string") for k in range(4)])
    # Longer local parts after collisions: short ones have few forms.
    local = F.concat(remake(F.substring_index("same", "@", 1), "abcdefghijklmnopqrstuvwxyz"),
                     F.when(attempt > 2, attempt.cast("string")).otherwise(""))
    return (F.when(F.col("kind") == "email", F.concat(local, F.lit("@mail.example.org")))
            .when(F.col("kind") == "ip", octets).when(F.col("kind") == "secret", remake(F.col("same"), "abcdef"))
            .when(F.col("kind").isin("card", "phone"), remake(F.col("same"), ""))
            .when(cyrillic, name("Cyrillic")).otherwise(name("Latin")))


def _name_parts(entity: Column) -> Column:
    """A titled name as parts with a ``kind`` and ``said``, spaces included: title
    and initials stay as they are, the last word is the family name."""
    gender = F.when(entity.rlike(f"^(?:{_TITLES['f']})\\b"), "given f").otherwise("given m")
    pieces = F.regexp_extract_all(entity, F.lit(r"^\S+ |\p{Lu}\. ?|[^ .]+| "), F.lit(0))
    return F.transform(pieces, lambda p, k: F.struct(F.when(k == F.size(pieces) - 1, "family").when(
        (k > 0) & (F.length(p) > 1) & ~F.contains(p, F.lit(".")), gender).otherwise("kept").alias("kind"), p.alias("said")))


def draw_surrogates(entities: DataFrame, key: str, max_attempts: int = 50) -> DataFrame:
    """Add ``surrogate`` to a table of distinct ``kind`` and ``same``. Values
    that two entities drew, or that are entities themselves, are drawn again."""
    open_, done = entities.withColumn("attempt", F.lit(0)), None
    real = entities.select("kind", F.col("same").alias("surrogate"))
    for _ in range(max_attempts):
        drawn = open_.withColumn("surrogate", _surrogate(key, F.col("attempt")))
        first = Window.partitionBy("kind", "surrogate").orderBy("same")
        taken = real if done is None else real.unionByName(done.select("kind", "surrogate"))
        drawn = (drawn.withColumn("place", F.row_number().over(first))
                 .join(taken.distinct().withColumn("taken", F.lit(True)), ["kind", "surrogate"], "left")
                 .withColumn("free", (F.col("place") == 1) & F.col("taken").isNull()).checkpoint())
        fixed = drawn.where("free").select("kind", "same", "surrogate")
        done = fixed if done is None else done.unionByName(fixed)
        open_ = drawn.where("not free").select("kind", "same", (F.col("attempt") + 1).alias("attempt"))
        if open_.isEmpty():
            return done
    raise RuntimeError("no distinct surrogates left for some entities; their form allows too few values")


def _in_form_of(entity: Column, surrogate: Column) -> Column:
    """Surrogate digits in the entity's grouping; letters in its case."""
    spread = F.aggregate(F.split(entity, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), lambda done, c: F.when(
        c.rlike("[0-9]"), F.struct(F.concat(done["text"], F.substring(surrogate, done["next"], F.lit(1))).alias("text"),
                                   (done["next"] + 1).alias("next"))).otherwise(
        F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))))["text"]
    return (F.when(F.col("kind").isin("card", "phone"), spread)
            .when(~F.col("kind").isin(*_NAMES) & (F.upper(entity) == entity) & (F.lower(entity) != entity), F.upper(surrogate))
            .otherwise(surrogate))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The same rows and columns with all personal data in ``text`` replaced.

    Texts without personal data, NULL and empty texts stay as they are. The
    result depends on the key and on the entities of the whole table only.
    """
    checkpoint_dir(docs.sparkSession)
    pattern, columns = _anything(), docs.columns
    found = F.col("text").rlike(pattern)
    row = F.struct(*columns).alias("row")
    private = docs.where(found).select(row, F.monotonically_increasing_id().alias("at"), F.split("text", pattern, -1).alias("between"),
                                       F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("entities")).checkpoint()
    entity, kind = F.col("entity"), kind_of(F.col("entity"))
    parts = F.when(kind == "name", _name_parts(entity)).otherwise(F.array(F.struct(kind.alias("kind"), entity.alias("said"))))
    mentions = (private.select("at", F.posexplode("entities").alias("place", "entity"))
                .select("at", "place", F.posexplode(parts).alias("part", "p")).select("at", "place", "part", "p.*"))
    mentions = mentions.withColumn("same", _same(F.col("kind"), F.col("said"))).checkpoint()
    surrogates = draw_surrogates(mentions.where("kind != 'kept'").select("kind", "same").distinct(), key)
    value = F.coalesce(_in_form_of(F.col("said"), F.col("surrogate")), "said")
    told = (mentions.join(surrogates, ["kind", "same"], "left").withColumn("value", value)
            .groupBy("at", "place").agg(
                F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "value"))), lambda p: p["value"]), "").alias("value"),
                F.collect_set(F.when(F.col("kind").isin(*_NAMES), F.struct("said", "value"))).alias("names"))
            .groupBy("at").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("said"),
                               F.array_distinct(F.flatten(F.collect_list("names"))).alias("names")))
    # Untitled mentions of the names found in the same document.
    known = F.map_from_entries(F.filter("names", lambda n, k: F.array_position(F.col("names.said"), n["said"]) == k + 1))
    any_name = F.concat(F.lit(r"(?<![\p{L}-])(?:"), F.array_join("names.said", "|"), F.lit(r")(?![\p{L}-])"))

    def without_names(text: Column) -> Column:
        others, found_names = F.split(text, any_name, -1), F.regexp_extract_all(text, any_name, F.lit(0))
        return F.array_join(F.transform(others, lambda o, k: F.concat(o, F.coalesce(F.element_at(known, F.get(found_names, k)), F.lit("")))), "")

    text = F.array_join(F.transform("between", lambda part, k: F.concat(
        F.when(F.size("names") > 0, without_names(part)).otherwise(part), F.coalesce(F.get("said.value", k), F.lit("")))), "")
    replaced = private.join(told, "at").select("row", text.alias("replaced"))
    return (docs.where(~F.coalesce(found, F.lit(False)))
            .unionByName(replaced.select(*[F.col("replaced").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns])))


def without_personal_data(spark, folder: str) -> DataFrame:
    """Every document in ``folder`` with surrogates for personal data."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return replace_personal_data(docs.select("doc_id", "text"), key="surrogates-1")
