"""Replace personal data and secrets in texts by keyed surrogates of the same kind and format.

The distinct entities of all texts get their surrogates in one table. Two entities never share
one, and no surrogate is itself an entity of the texts: entities that collide draw again. The same
person, number or address gets the same surrogate wherever it occurs and however it is punctuated.
Persons are known by a title. Their given names and surnames have surrogates of their own, which also
replace these names where the same text repeats them without the title. Initials stay as they are, and
each part of a name with hyphens is a name.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitreach.llm.grouping import written
from transitreach.session import checkpoint_root

FEMALE, MALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|г-жа", "Mr|Herr|Monsieur|Señor|Sr|Господин|г-н"
#: Titles of women and men alike.
NEUTRAL = "Dr|Prof|Professor|Доктор|Профессор"
TITLES = rf"(?:(?:{FEMALE}|{MALE}|{NEUTRAL})\.? )"
SECRET_KEYS = "(?i:password|passwd|passphrase|secret|token|(?:api|secret|access|private)[_ -]?key)"
NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{L}++(?:-\p{Lu}\p{L}++)*+(?![\w.%+-]*+@)"
INITIALS = r"(?:\p{Lu}\. ?)"
#: Calling codes of one and two digits; all others have three.
CALLING_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: How each kind of entity is written, in the order in which a piece of text is tried.
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "secret": rf"(?<=[=:\s\"'])(?<={SECRET_KEYS}[\"']{{0,1}}\s{{0,2}}[=:]\s{{0,2}}[\"']{{0,1}})(?=[/+._-]*+[A-Za-z0-9])[\w/+.-]{{8,}}+|(?<!\w)AKIA[0-9A-Z]{{16}}(?!\w)",
    "account": r"(?<!\w)(?=[A-Z]{2}\d\d(?:[ A-Z]{0,6}\d){8})[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "long address": r"(?<![\w:.])(?=[A-Fa-f:]*+\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "card": r"(?<![\w.-])(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})(?![\w-])",
    "phone": r"(?<![\w.-])(?:(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}|\+\d(?:[ ()./-]{0,2}\d){7,14})(?![\w-])",
    "number": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "person": rf"(?<!\p{{L}}){TITLES}++{INITIALS}*+{NAME}(?: {INITIALS}*+{NAME})?",
}
ENTITY = "|".join(KINDS.values())
_UNNAMED = "|".join(pattern for kind, pattern in KINDS.items() if kind != "person")
#: The same, and all capitalised words in a row, which may be names that the text has with a title elsewhere.
_MENTION = rf"{_UNNAMED}|(?<!\p{{L}}){NAME}(?: (?!{_UNNAMED}){NAME})*"
#: Cyrillic surnames that take an ending for women.
_INFLECTED = "(?:[оеё]в|[иы]н)"
#: Cheap test that every text with an entity passes.
_HINT = rf"[@0-9]|AKIA|{SECRET_KEYS}|{TITLES}"

#: Given names by gender and script, and the syllables that surnames are built from.
GIVEN = {
    ("female", "latin"): "Alma Berta Clara Dora Edith Flora Greta Hanna Ida Julia Klara Lena Marta Nora Olga Paula Rosa Sara Tilda Vera",
    ("male", "latin"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Noel Oscar Paul Ralf Simon Theo Viktor",
    ("neutral", "latin"): "Alex Charlie Chris Jamie Kim Luca Mika Nikola Robin Sascha Toni Valery",
    ("female", "cyrillic"): "Алла Вера Дарья Елена Зоя Инна Клара Лидия Мария Нина Ольга Раиса",
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел",
    ("neutral", "cyrillic"): "Валя Женя Паша Саша Слава Шура",
}
SYLLABLES = {"latin": "ba be bo da de do fa fe ga go ha he ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se ta te to va ve",
             "cyrillic": "ба бе во га да до ка ке ко ла ле ло ма ме мо на не но па ра ро са се та то"}
#: Letters of one case and script change among themselves.
ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзиклмнопрстуфхцчшэюя",
             "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")
MAX_DRAWS = 50


def _pick(options: str | list[str], seed: Column, place: Column) -> Column:
    """One of some words or letters, decided by a seed and a place."""
    options = F.array(*map(F.lit, options))
    return F.get(options, F.pmod(F.xxhash64(seed, place), F.size(options)).cast("int"))


def _scrambled(text: Column, seed: Column) -> Column:
    """Other letters and digits of the same case and script at each place; the rest stays.

    A digit other than 0 doesn't become 0, and texts in hexadecimal stay so.
    """
    hexadecimal = text.rlike("^[0-9a-f]+$")

    def other(letter: Column, place: Column) -> Column:
        out = F.when(letter == "0", _pick("0123456789", seed, place)).when(letter.rlike("[1-9]"), _pick("123456789", seed, place))
        out = out.when(hexadecimal, _pick("abcdef", seed, place))
        for alphabet in ALPHABETS:
            out = out.when(F.lit(alphabet).contains(letter), _pick(alphabet, seed, place))
        return out.otherwise(letter)

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid after all its others."""
    values = F.transform(F.split(digits, ""), lambda d, i: F.when((F.length(digits) - i) % 2 == 1, F.pmod(d.cast("int") * 2, F.lit(10)) + F.when(
        d.cast("int") > 4, 1).otherwise(0)).otherwise(d.cast("int")))
    return F.pmod(10 - F.pmod(F.aggregate(values, F.lit(0), lambda a, b: a + b), F.lit(10)), F.lit(10)).cast("string")


def _account(normal: Column, scrambled: Column) -> Column:
    """A bank account of the same country, with the two check digits that make it valid (ISO 7064, 97-10)."""
    country, rest = F.substring(normal, 1, 2), F.substring(scrambled, 5, 1 << 30)
    values = F.transform(F.split(F.concat(rest, country, F.lit("00")), ""), lambda c: F.conv(c, 36, 10).cast("int"))
    remainder = F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), rest)


def _syllables(script: str, count: Column, seed: Column) -> Column:
    """So many syllables; none for a count of 0."""
    return F.array_join(F.transform(F.sequence(F.lit(0), count), lambda i: F.when(i > 0, _pick(SYLLABLES[script].split(), seed, i))), "")


def _names(mention: Column) -> Column:
    """The names of a person with a title, each after its role: female, male, neutral (all given names) or surname."""
    words = F.split(F.regexp_replace(mention, rf"^{TITLES}+|(?<!\p{{L}}){INITIALS}+", ""), " ")
    given = F.when(mention.rlike(rf"^{TITLES}*(?:{FEMALE})\.? "), "female ").when(mention.rlike(rf"^{TITLES}*(?:{MALE})\.? "), "male ") \
        .otherwise("neutral ")
    return F.flatten(F.transform(words, lambda word, i: F.transform(F.split(word, "-"), lambda part: F.concat(
        F.when(i == F.size(words) - 1, "surname ").otherwise(given), part))))


def _name(name: Column, seed: Column, draw: Column) -> Column:
    """A name of the same role and script.

    Each draw has names of one more syllable, so free ones never run out.
    """
    cyrillic = name.rlike(r"\p{IsCyrillic}+$")

    def given(gender: str, script: str) -> Column:
        return F.initcap(F.concat(_syllables(script, draw, seed), F.lower(_pick(GIVEN[gender, script].split(), seed, F.lit(0)))))

    surnames = {script: F.initcap(_syllables(script, draw + 3, seed)) for script in SYLLABLES}
    out = F.when(name.startswith("surname ") & cyrillic, F.concat(surnames["cyrillic"], F.when(name.rlike(_INFLECTED + "$"), "в").otherwise("ко"))) \
        .when(name.startswith("surname "), F.concat(surnames["latin"], F.lit("n")))
    for gender, script in GIVEN:
        out = out.when(name.startswith(f"{gender} ") & (cyrillic == (script == "cyrillic")), given(gender, script))
    return out


def _surrogate(kind: Column, normal: Column, seed: Column, draw: Column) -> Column:
    """Another entity of the same kind, in its plain form.

    Short addresses and secrets have few others of their format; from the fourth draw on they get longer.
    """
    digits = _scrambled(normal, seed)
    longer = F.concat(F.substring(seed, F.lit(1), F.greatest(draw - 2, F.lit(0))), digits)
    card = F.when(F.length(normal) == 15, F.concat(F.substring(normal, 1, 2), F.substring(digits, 3, 12))) \
        .otherwise(F.concat(F.substring(normal, 1, 1), F.substring(digits, 2, 14)))
    code = F.regexp_extract(normal, CALLING_CODE, 0)
    groups = F.transform(F.split(normal, ":"), lambda g, i: F.substring(F.sha2(F.concat(seed, i.cast("string")), 256), F.lit(1), F.length(g)))
    octets = F.transform(F.split(normal, r"\."), lambda o, i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string"))
    return (F.when(kind == "email", F.concat(F.regexp_replace(longer, r"\.[^.]*$", ""), F.lit(".example")))
            .when(normal.startswith("AKIA"), F.concat(F.lit("AKIA"), F.substring(digits, 5, 1 << 30)))
            .when(kind == "address", F.array_join(octets, "."))
            .when(kind == "long address", F.array_join(groups, ":"))
            .when(kind == "account", _account(normal, digits))
            .when(kind == "card", F.concat(card, _check_digit(card)))
            .when(kind == "phone", F.concat(code, F.substring(digits, F.length(code) + 1, F.length(digits))))
            .when(kind == "person", _name(normal, seed, draw)).when(kind == "secret", longer).otherwise(digits))


def _filled(surface: Column, digits: Column) -> Column:
    """The digits and capital letters in the places where the surface has its own."""
    def place(letter: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(surface, F.lit(1), i + 1), "[^A-Z0-9]", ""))
        return F.when(letter.rlike("[A-Z0-9]"), F.substring(digits, before, F.lit(1))).otherwise(letter)
    return F.array_join(F.transform(F.split(surface, ""), place), "")


def surrogate_table(surfaces: DataFrame, key: str) -> DataFrame:
    """(surface, kind, surrogate) for a table of distinct entities in its column ``surface``.

    Names of persons stand there one by one, each after its role: ``female Ann``, ``surname Lee``.
    """
    checkpoint_root(surfaces.sparkSession)
    entity = F.col("surface")
    kind = reduce(lambda out, k: out.when(entity.rlike(f"^(?:{KINDS[k]})$"), k), ("email", "account", "address", "long address", "card", "phone", "number"),
                  F.when(entity.rlike("^(?:female|male|neutral|surname) "), "person")).otherwise("secret")
    feminine = entity.rlike(f"^surname .*{_INFLECTED}а$")
    spaced = F.col("kind").isin("account", "card", "phone", "number")
    plain = F.when(F.col("kind").isin("email", "long address"), F.lower(entity)).when(
        spaced, F.regexp_replace(entity, "[^+A-Z0-9]", "")).when(
        feminine, F.regexp_replace(entity, "а$", "")).otherwise(entity)
    known = surfaces.select("surface", kind.alias("kind")).withColumn("normal", plain).checkpoint()
    open_ = known.select("kind", "normal").distinct().withColumn("draw", F.lit(0))
    bare = F.when(F.col("kind") == "person", F.regexp_replace("normal", r"^\S+ ", "")).otherwise(F.col("normal"))
    real = known.select("kind", bare.alias("surrogate")).distinct().withColumn("real", F.lit(True))
    for _ in range(MAX_DRAWS):
        seed = F.sha2(F.concat_ws("|", F.lit(key), "kind", "normal", "draw"), 256)
        drawn = open_.withColumn("seed", seed).withColumn("surrogate", _surrogate(F.col("kind"), F.col("normal"), F.col("seed"), F.col("draw")))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("normal").alias("first"))
        drawn = (drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
                 .select("kind", "normal", "draw", "surrogate",
                         (F.col("real").isNotNull() | (F.col("first") != F.col("normal"))).alias("taken")).checkpoint())
        if drawn.filter("taken").isEmpty():
            break
        open_ = drawn.select("kind", "normal", (F.col("draw") + F.col("taken").cast("int")).alias("draw"))
    else:
        raise RuntimeError(f"surrogates still collide after {MAX_DRAWS} draws")
    written_as = F.when(spaced, _filled(entity, F.ltrim(F.col("surrogate"), F.lit("+")))) \
        .when(feminine, F.concat("surrogate", F.lit("а"))) \
        .otherwise(F.col("surrogate"))
    return known.join(drawn, ["kind", "normal"]).select("surface", "kind", written_as.alias("surrogate"))


def with_surrogates(documents: DataFrame, key: str, text_column: str = "text", count_column: str = "n_replaced") -> DataFrame:
    """Replace the entities in every text; ``count_column`` tells how many occurrences were replaced.

    ``key`` decides all surrogates: the same key gives the same ones for the same collection. Texts
    without entities, nulls included, stay as they are with a count of 0. All rows and columns stay;
    a column that has the count's name is replaced.
    """
    text = F.col(text_column)

    def all_of(pattern: str, column: Column = text) -> Column:
        return F.regexp_extract_all(column, F.lit(pattern), F.lit(0))

    has = F.coalesce(text.rlike(_HINT) & text.rlike(ENTITY), F.lit(False))
    concerned = documents.filter(has)
    named = concerned.select(F.xxhash64(text).alias("text_key"), F.explode(F.concat(
        all_of(_UNNAMED), F.flatten(F.transform(all_of(KINDS["person"]), _names)))).alias("surface")).distinct()
    named = written(named, "entities")
    table = surrogate_table(named.select("surface").distinct(), key)
    per_text = named.join(table, "surface").groupBy("text_key").agg(
        F.map_from_entries(F.collect_set(F.struct("surface", "surrogate"))).alias("surrogates"))

    surrogates, persons = F.col("surrogates"), F.col("persons")

    def renamed(word: Column) -> Column:
        return F.array_join(F.transform(F.split(word, "-"), lambda part: F.coalesce(
            *[surrogates[F.concat(F.lit(f"{role} "), part)] for role in ("female", "male", "neutral", "surname")], part)), "-")

    between = F.when(persons, F.split("text", _MENTION, -1)).otherwise(F.split("text", _UNNAMED, -1))
    put = F.transform("found", lambda piece: F.coalesce(surrogates[piece], F.array_join(F.transform(F.split(piece, " "), renamed), " ")))
    pieces = F.zip_with(between, put, lambda part, new: F.concat(part, F.coalesce(new, F.lit(""))))
    count = F.size(F.filter(F.zip_with("found", put, lambda old, new: old != new), lambda changed: changed))
    names = [c for c in documents.columns if c != count_column]
    changed = (concerned.select(F.struct(*names).alias("row"), text.alias("text"), F.xxhash64(text).alias("text_key"),
                                text.rlike(KINDS["person"]).alias("persons"))
               .withColumn("found", F.when(persons, all_of(_MENTION, F.col("text"))).otherwise(all_of(_UNNAMED, F.col("text"))))
               .join(per_text, "text_key")
               .select("row", F.array_join(pieces, "").alias("text"), count.alias("count")))
    changed = changed.select(*[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in names],
                             F.col("count").alias(count_column))
    return documents.filter(~has).withColumn(count_column, F.lit(0)).select(*names, count_column).union(changed)
