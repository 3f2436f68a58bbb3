"""Replace personal data by keyed surrogates of the same type and format."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import run_dir

FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Mme", "Г-жа"]
MALE_TITLES = ["Mr", "Herr", "Señor", "Monsieur", "Г-н"]
_TITLES = "|".join(sorted(FEMALE_TITLES + MALE_TITLES, key=len, reverse=True))
# Capitalised words that often follow a name and are not part of it.
DAYS_AND_MONTHS = "Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday|January|February|March|July|September|October|November|December"
_NO_NAME = rf"(?!(?:{_TITLES}|{DAYS_AND_MONTHS})(?!\p{{L}}))"

# A name of two letters or more, such as Smith-Jones, O'Brien, d'Artagnan or N'Dour.
_NAME = r"(?:d['’]\p{Lu}|\p{Lu}['’]\p{Lu}|\p{Lu}['’](?=\p{L}{4})|\p{Lu}\p{M}*(?=\p{L}))[\p{L}\p{M}]+(?:['’]\p{Lu}[\p{L}\p{M}]*|-[\p{L}\p{M}]+)*"
# What may stand before a name: further titles, initials and particles.
_BEFORE = r"(?:(?:Dr|Prof|Dra)\b\.? ?|\p{Lu}(?:\. ?| )|(?:van|von|der|den|de|del|della|di|da|dos|du|zu|ter|ten|bin|ibn|al|de las?|de los) ){0,8}"
# One capitalised word, read once and without going back; one that begins an e-mail address is left to that.
_WORD = rf"(?=\p{{Lu}}){_NO_NAME}(?![\w.%+-]*+@)\p{{Lu}}[\p{{L}}\p{{M}}]*+(?:-[\p{{L}}\p{{M}}]++|['’]\p{{Lu}}[\p{{L}}\p{{M}}]++){{0,4}}+"

CARD_NUMBERS = [
    r"6\d{3}(?:[ -]?\d{4}){3}[ -]?\d{3}",
    r"\d{4}(?:[ -]?\d{4}){3}",
    r"\d{4}[ -]?\d{6}[ -]?\d{5}",
    # Other numbers of these lengths, such as times, are common; those of cards start with these digits.
    r"3[0689]\d{2}[ -]?\d{6}[ -]?\d{4}",
    r"4\d{3}(?:[ -]?\d{3}){3}",
    r"[456]\d{16,18}",
]
# Ten digits, as (017) 555-7713: the country code 1 is left out.
NORTH_AMERICAN = r"(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
NATIONAL_PHONES = [
    NORTH_AMERICAN,
    r"\(\d{2,3}\)(?=(?:[ .-]?\d){6})(?:[ .-]?\d{2,4}){2,4}",
    # With a leading 0, as (030) 1234567, 06 12 34 56 78 or 0171/1234567; dates are left alone.
    r"\(0\d{1,4}\)(?=(?:[ .-]?\d){5})(?:[ .-]?\d{2,8}){1,4}",
    r"(?!\d\d[./-]\d\d[./-]\d{4})(?=(?:\d[ ./-]?){8,13}\d(?![ ./-]?\d))0\d{1,4}(?:[ ./-]?\d{2,8}){1,5}",
    # Nine digits, as 612 34 56 78 or 91 123 45 67.
    r"[6-9]\d{2}(?:[ .-]\d{2}){3}",
    r"[89]\d[ .-]\d{3}(?:[ .-]\d{2}){2}",
]

# Kinds in the order in which they are tried at one place.
PATTERNS = {
    # A search starts only where a run of such characters does, or the last match ended, so long runs are read once.
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "card": rf"(?<![\w.-])(?:{'|'.join(CARD_NUMBERS)})(?!\w|-\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": rf"(?<![\w+])\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:[ .-]?\d{{2,4}}){{2,4}}(?!\w)|(?<![\w+.,/:-])(?:{'|'.join(NATIONAL_PHONES)})(?![\w:]|[.,/-]\d)",
    "person": rf"(?<!\w)(?:{_TITLES})\.?\s{_BEFORE}{_NAME}(?: {_NO_NAME}{_BEFORE}{_NAME}){{0,4}}",
    # Capitalised words in a row: names without a title, if the corpus has them with one elsewhere.
    "untitled": rf"(?<![\w'’.%+-]){_WORD}(?: {_WORD}){{1,5}}",
}
# Nothing starts inside a word, unless the last match ended there.  Asking this once spares each kind the question.
ANY = rf"(?:\G|(?<!\w))(?:{'|'.join(PATTERNS.values())})"
# Texts without any of these characters or titles hold no entity; a cheap test that spares most of them the full search.
HINT = rf"@|\d[ .-]?\(?\d|\p{{L}} \p{{Lu}}|{_TITLES}"
NUMBERS = ["phone", "ssn", "card", "ip"]
ROUNDS = 8

LATIN_SYLLABLES = ["ba", "be", "da", "de", "fa", "ga", "jo", "ka", "la", "li", "ma", "mi", "na", "no", "ra", "ri"]
CYRILLIC_SYLLABLES = ["ба", "бе", "да", "де", "фа", "га", "жо", "ка", "ла", "ли", "ма", "ми", "на", "но", "ра", "ри"]


def _kind(mention: Column) -> Column:
    kind = F.when(mention.rlike(rf"^(?:{_TITLES})(?!\p{{L}})"), "person").otherwise("untitled")
    for name in ["phone", "ssn", "card", "ip", "email"]:
        kind = F.when(mention.rlike(rf"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _identity(kind: Column, mention: Column) -> Column:
    """What mentions of one entity have in common, whatever their layout; of people, their title's gender and their surname."""
    title_female = mention.rlike(rf"^(?:{'|'.join(FEMALE_TITLES)})(?!\p{{L}})")
    person = F.concat(F.when(title_female, "f ").otherwise("m "), _plain_name(F.regexp_extract(mention, r"(\S+)$", 1)))
    digits = F.regexp_replace(mention, r"\D", "")
    digits = F.when((kind == "phone") & mention.rlike(f"^{NORTH_AMERICAN}$"), F.concat(F.lit("1"), digits)).otherwise(digits)
    return F.when(kind.isin("phone", "card", "ssn"), digits).when(kind == "person", person).otherwise(F.lower(mention))


def _plain_name(name: Column) -> Column:
    return F.translate(F.lower(name), "’", "'")


def _tell_people_apart(mentions: DataFrame, path: str) -> DataFrame:
    """Give people of one surname their own entities, and names without a title the person they stand for.

    Where a surname and gender go with several first names in the corpus, each
    full name is a person.  The surname alone then stands for the only such
    person of its document, if there is one.  Names that never have a title lose
    their entity.
    """
    spark = mentions.sparkSession

    def saved(rows: DataFrame, name: str) -> DataFrame:
        # A stored table lets Spark broadcast it if it is small, and split hot names if not.
        rows.write.parquet(f"{path}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}")

    names = F.regexp_extract_all(F.regexp_replace("mention", rf"^(?:{_TITLES})\.?\s(?:(?:Dra?|Prof)\b\.? ?)*", ""), F.lit(f"({_NAME})"), F.lit(1))
    people = mentions.where("kind = 'person'").withColumn("_names", F.transform(names, _plain_name))
    people = people.withColumn("first", F.when(F.size("_names") > 1, F.element_at("_names", 1)))
    full = people.where("first IS NOT NULL")
    shared = saved(full.groupBy("entity").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a < b").select("entity", F.lit(True).alias("shared")), "shared")
    document = F.xxhash64("doc_id", "_hash").alias("document")
    alone = full.join(shared, "entity", "left_semi").groupBy(document, "entity").agg(F.min("first").alias("only"), F.max("first").alias("b"))
    alone = saved(alone.where("only = b").drop("b"), "alone")
    first = F.coalesce("first", "only")
    own = F.concat(F.substring("entity", 1, 2), first, F.lit(" "), F.substring("entity", 3, 1000))
    people = people.withColumn("document", document).join(shared, "entity", "left").join(alone, ["document", "entity"], "left")
    people = people.withColumn("entity", F.when(F.col("shared") & first.isNotNull(), own).otherwise(F.col("entity")))

    # "Mr John Paul Smith" is known as John Smith and as Paul Smith.
    known_as = F.array_distinct(F.array(F.element_at("_names", 1), F.element_at("_names", -2)))
    surname = F.regexp_extract("entity", r"(\S+)$", 1)
    known = people.where("first IS NOT NULL").select("entity", F.explode(known_as).alias("known_as"))
    known = saved(known.groupBy(F.concat("known_as", F.lit(" "), surname).alias("name")).agg(F.min("entity").alias("entity")), "known")
    untitled = mentions.where("kind = 'untitled'").withColumn("name", _plain_name(F.regexp_extract("mention", r"(\S+ \S+)$", 1)))
    untitled = untitled.drop("entity").join(known, "name", "left").withColumn("kind", F.lit("person"))
    others = mentions.where("kind NOT IN ('person', 'untitled')")
    return others.unionByName(people.select(mentions.columns)).unionByName(untitled.select(mentions.columns))


def _luhn_digit(digits: Column) -> Column:
    """Check digit for a string of digits."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(at % 2 == 0, F.when(doubled > 9, doubled - 9).otherwise(doubled)).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)
    return ((10 - total % 10) % 10).cast("string")


def _permuted(left: Column, right: Column, sizes: tuple[Column, Column], key: Column) -> tuple[Column, Column]:
    """A keyed permutation (Feistel network) of all pairs of numbers below ``sizes``."""

    def step(pair: Column, at: Column) -> Column:
        odd = at % 2 == 1
        mixed = F.sha2(F.concat_ws("\x1f", key, at.cast("string"), F.when(odd, pair["right"]).otherwise(pair["left"]).cast("string")), 256)
        shift = F.conv(F.substring(mixed, 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(odd, (pair["left"] + shift) % sizes[0]).otherwise(pair["left"]).alias("left"),
            F.when(odd, pair["right"]).otherwise((pair["right"] + shift) % sizes[1]).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)
    return done["left"], done["right"]


def _number_surrogate(kind: Column, entity: Column, key: str) -> Column:
    """Another number of the same format; different numbers always get different ones."""
    size = F.length(entity)
    # The country or issuer stays.  A card's last digit keeps its distance to the check digit, so valid numbers stay valid.
    card = kind == "card"
    body = F.substring(entity, F.lit(2), size - F.when(card, 2).otherwise(1))
    cut = F.floor(F.length(body) / 2).cast("int")
    rest = F.length(body) - cut
    tweak = F.concat_ws("\x1f", F.lit(key), kind, F.substring(entity, 1, 1), size.cast("string"))
    powers = tuple(F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long") for n in (cut, rest))
    left, right = _permuted(F.substring(body, F.lit(1), cut), F.substring(body, cut + 1, rest), powers, tweak)
    digits = F.concat(F.substring(entity, 1, 1), F.lpad(left.cast("string"), cut, F.lit("0")), F.lpad(right.cast("string"), rest, F.lit("0")))
    distance = F.substring(entity, size, F.lit(1)).cast("int") - _luhn_digit(F.substring(entity, F.lit(1), size - 1)).cast("int") + 10
    last = ((_luhn_digit(digits).cast("int") + distance) % 10).cast("string")

    octets = [F.split_part(entity, F.lit("."), F.lit(k)).cast("int") for k in range(1, 5)]
    pairs = _permuted(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (F.lit(65536), F.lit(65536)), F.concat_ws("\x1f", F.lit(key), kind))
    ip = F.concat_ws(".", *(part.cast("string") for pair in pairs for part in (F.floor(pair / 256), pair % 256)))
    return F.when(kind == "ip", ip).when(card, F.concat(digits, last)).otherwise(digits)


def _surrogate(kind: Column, entity: Column, attempt: int, key: str) -> Column:
    """Candidate e-mail address or name for an entity, drawn from a keyed hash; later attempts are longer, so they never run out."""

    def hashed(*parts: Column) -> Column:
        return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 512)

    def lettered(hexed: Column) -> Column:
        return F.translate(hexed, "0123456789abcdef", "bcdfghjklmnprstv")

    hexed = hashed(kind, entity, F.lit(str(attempt)))
    digits, letters = F.translate(hexed, "abcdef", "135790"), lettered(hexed)

    def like(shape: Column) -> Column:
        """Letters for letters, digits for digits, all else as it is."""
        chars = F.split(shape, "")
        return F.array_join(
            F.transform(
                chars, lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, i % 128 + 1, F.lit(1))).when(c.rlike("[a-z]"), F.substring(letters, i % 128 + 1, F.lit(1))).otherwise(c)
            ),
            "",
        )

    # Addresses of one domain keep one.
    domain = F.substring(lettered(hashed(F.lit("domain"), F.substring_index(entity, "@", -1))), 1, 12)
    email = F.concat(like(F.substring_index(entity, "@", 1)), F.substring(letters, 65, 2 * attempt), F.lit("@"), domain, F.lit(".example.org"))
    cyrillic = entity.rlike(r"\p{IsCyrillic}")
    picks = F.transform(F.sequence(F.lit(1), F.lit(4 + 2 * attempt)), lambda i: F.conv(F.substring(hexed, i, F.lit(1)), 16, 10).cast("int") + 1)

    def name(syllables: list[str]) -> Column:
        return F.array_join(F.transform(picks, lambda i: F.element_at(F.array(*map(F.lit, syllables)), i)), "")

    endings = [F.when(entity.startswith("f "), f).otherwise(m) for f, m in (("на", "н"), ("na", "n"))]
    person = F.initcap(F.when(cyrillic, F.concat(name(CYRILLIC_SYLLABLES), endings[0])).otherwise(F.concat(name(LATIN_SYLLABLES), endings[1])))
    return F.when(kind == "email", email).otherwise(person)


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct entity of ``entities`` (kind, entity).

    No two entities of a kind share one.  Numbers are permuted within their
    format, so a surrogate can be another real number by chance.  Names and
    e-mail addresses never equal a real one: where draws collide, the first
    entity keeps its draw and the others draw again, until all are settled.
    """
    spark = entities.sparkSession
    path = run_dir(spark, "surrogates")
    schema = "kind string, entity string, surrogate string"
    entities.distinct().write.parquet(f"{path}/entities")
    known = spark.read.schema("kind string, entity string").parquet(f"{path}/entities")
    is_number = F.col("kind").isin(NUMBERS)
    numbers = known.where(is_number).withColumn("surrogate", _number_surrogate(F.col("kind"), F.col("entity"), key))
    known = known.where(~is_number)
    waiting, settled = known, None
    for attempt in count():
        drawn = waiting.withColumn("surrogate", _surrogate(F.col("kind"), F.col("entity"), attempt, key))
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("entity")) == 1
        real = known.select("kind", _as_surrogate(F.col("kind"), F.col("entity")).alias("surrogate")).distinct()
        free = drawn.withColumn("_first", first).where("_first").drop("_first").join(real, ["kind", "surrogate"], "left_anti")
        if settled is not None:
            free = free.join(settled, ["kind", "surrogate"], "left_anti")
        free.select("kind", "entity", "surrogate").write.parquet(f"{path}/draws/draw={attempt}")
        settled = spark.read.schema(schema).parquet(f"{path}/draws").select("kind", "entity", "surrogate")
        waiting = known.join(settled, ["kind", "entity"], "left_anti")
        if waiting.isEmpty():
            return numbers.unionAll(settled)


def _as_surrogate(kind: Column, entity: Column) -> Column:
    return F.when(kind == "person", F.initcap(F.regexp_extract(entity, r"(\S+)$", 1))).otherwise(entity)


def _in_layout(kind: Column, mention: Column, surrogate: Column) -> Column:
    """The surrogate written as the mention is: its separators, its title or the words before the name."""
    gaps = F.split(mention, "[0-9]")
    # A number written without its country code takes the last digits.
    digits = F.split(F.right(surrogate, F.size(gaps) - 1), "")
    spread = F.array_join(F.zip_with(gaps, digits, lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")
    titled = F.concat(F.regexp_extract(mention, rf"^((?:{_TITLES})\.?\s|.*?(?=\S+ \S+$))", 1), surrogate)
    return F.when(kind.isin("phone", "card", "ssn"), spread).when(kind == "person", titled).otherwise(surrogate)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail and IP addresses, phone, card and social security numbers, and titled names in ``docs`` (doc_id, text).

    A surrogate is drawn from a hash under the secret ``key``, so only its holder
    can tell which entity it stands for.  It has the entity's type and format: the
    same separators and number of digits, a valid check digit where the card
    number had one, a name of the title's gender in the name's script, which stands
    for all names after the title.  People are told apart by gender, surname and,
    where several share these, first name.  Capitalised words that follow a title
    count as names, except days and months.  A first name and surname without a
    title are replaced if they have one anywhere in the corpus.  One entity has one
    surrogate in the whole corpus, in whatever layout it is written, and different
    entities have different ones.

    One row per input row: doc_id, text and n_replaced.  Texts without personal
    data, null and empty texts stay as they are.  Rows equal in doc_id and text
    get the same result.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_hash"))
    holds = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ANY), F.lit(False))
    held = keyed.where(holds)
    mention = F.posexplode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("at", "mention")
    mentions = held.dropDuplicates(["doc_id", "_hash"]).select("doc_id", "_hash", mention).withColumn("kind", _kind(F.col("mention")))
    mentions = mentions.withColumn("entity", _identity(F.col("kind"), F.col("mention")))
    path = run_dir(docs.sparkSession, "mentions")
    mentions.write.parquet(f"{path}/found")
    mentions = docs.sparkSession.read.schema(mentions.schema).parquet(f"{path}/found")
    mentions = _tell_people_apart(mentions, path)

    surrogates = surrogate_table(mentions.where("entity IS NOT NULL").select("kind", "entity"), key)
    replaced = mentions.join(surrogates, ["kind", "entity"], "left")
    new = F.when(F.col("surrogate").isNull(), F.col("mention")).otherwise(_in_layout(F.col("kind"), F.col("mention"), F.col("surrogate")))
    by_text = replaced.groupBy(F.col("doc_id").alias("_id"), F.col("_hash").alias("_text")).agg(
        F.array_sort(F.collect_list(F.struct("at", new.alias("new")))).alias("_new"), F.count("surrogate").cast("int").alias("n_replaced")
    )
    # Texts in which nothing is replaced stay as they are, without another search.
    by_text = by_text.where("n_replaced > 0")
    own = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text"))
    text = F.array_join(F.zip_with(F.split("text", ANY), F.col("_new.new"), lambda gap, to: F.concat(gap, F.coalesce(to, F.lit("")))), "")
    changed = F.when(F.col("_new").isNotNull(), text).otherwise(F.col("text"))
    return keyed.join(by_text, own, "left").select("doc_id", changed.alias("text"), F.coalesce("n_replaced", F.lit(0)).alias("n_replaced"))
