"""Personal data replaced by consistent stand-ins.

Detected entities keep their type and look: a phone number becomes another
number in the same layout, a family name another pronounceable name in the same
script, a given name another of the same gender. The stand-in is derived from a
secret key and the entity alone, so an entity has the same one in every document
and every run. Stand-ins that clash with each other or with an entity of the
corpus are drawn again until different entities have different stand-ins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.llm.storage import join_small, stored, with_row_keys

MALE = ["James", "John", "Robert", "Michael", "William", "David", "Richard", "Joseph", "Thomas", "Charles",
        "Daniel", "Matthew", "Anthony", "Steven", "Andrew", "Hans", "Klaus", "Wolfgang", "Pierre", "Jacques",
        "Carlos", "Miguel", "Javier", "Alejandro"]
FEMALE = ["Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Barbara", "Susan", "Jessica", "Sarah", "Karen",
          "Margaret", "Emily", "Michelle", "Laura", "Rebecca", "Ursula", "Ingrid", "Heike", "Sophie", "Camille",
          "Isabel", "Carmen", "Lucia", "Elena"]
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora"]
_GIVEN = "|".join(MALE + FEMALE)

#: What each type of entity looks like, in the order in which types are tried at a place.
PATTERNS = {
    "secret": r"(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{32,128}|AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})(?![0-9A-Za-z])",
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    # With a plus sign 8 to 15 digits in any grouping (11 after +1, so that a number behind it stays apart), else by layout.
    "phone": r"(?<![\w+])(?:\+1(?:[ .()/-]{0,2}\d){10}|\+\d(?:[ .()/-]{0,2}\d){7,14}"
             r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4})(?![\w-])",
    "given": rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{_GIVEN})(?= \p{{Lu}}\p{{Ll}})",
    "family": rf"(?<!\p{{L}})(?=\p{{Lu}}\p{{Ll}})(?<=\b(?:{'|'.join(TITLES)}|{_GIVEN})\.? )\p{{Lu}}\p{{Ll}}+(?:[’'-]\p{{Lu}}?\p{{Ll}}+)*",
}
ANY = "|".join(PATTERNS.values())
#: Letters that stand in for letters of the same kind.
ALPHABETS = {"[0-9]": "0123456789", "[aeiou]": "aeiou", "[a-z]": "bcdfghklmnprstvw", "[AEIOU]": "AEIOU",
             "[A-Z]": "BCDFGHKLMNPRSTVW", "[àâäáãåèéêëìíîïòóôöõùúûü]": "àâäáèéêëíîïóôöúûü",
             r"\\p{IsCyrillic}&&\\p{Ll}": "абвгдеиклмнопрсту", r"\\p{IsCyrillic}&&\\p{Lu}": "АБВГДЕИКЛМНОПРСТУ",
             r"\\p{IsGreek}&&\\p{Ll}": "αβγδεικλμνοπρστυ", r"\\p{IsHan}": "王李张刘陈杨赵黄周吴徐孙"}
#: Draws that keep an entity's length; later ones add letters, so that crowded formats find room.
SAME_LENGTH_DRAWS = 4


def _kind(mention: Column) -> Column:
    """The type of a mention cut from its text; a name without its surroundings is told by the list."""
    found = F.when(mention.isin(MALE + FEMALE), "given")
    for name in ("email", "ip", "ssn", "secret", "iban", "card", "phone"):
        found = found.when(mention.rlike("^(?:" + PATTERNS[name] + ")$"), name)
    return found.otherwise("family")


def _upper_hex(kind: Column, mention: Column) -> Column:
    """Whether a token is a hex number in capitals."""
    return (kind == "secret") & mention.rlike("^(?=[0-9]*[A-F])[0-9A-F]{32,}$")


def _entity(kind: Column, mention: Column) -> Column:
    """What different spellings of one entity have in common."""
    return (F.when(kind.isin("ssn", "card", "phone"), F.regexp_replace(mention, "[^0-9]", ""))
            .when((kind == "email") | _upper_hex(kind, mention), F.lower(mention)).otherwise(mention))


def _number(digest: Column, place: Column) -> Column:
    """A number below 65536 for each place, from a hex digest of 256 digits."""
    return F.conv(F.substr(digest, F.pmod(place, F.lit(64)) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _pick(letters: str, number: Column) -> Column:
    return F.substr(F.lit(letters), F.pmod(number, F.lit(len(letters))) + 1, F.lit(1))


def _draw(kind: Column, entity: Column, draw: Column, key: str) -> Column:
    """The stand-in of an entity at its first or a later draw."""
    seed = F.concat_ws("\x1f", F.lit(key), kind, entity, draw.cast("string"))
    digest = F.concat(F.sha2(seed, 512), F.sha2(F.concat(seed, F.lit("+")), 512))
    extra = F.greatest(draw - (SAME_LENGTH_DRAWS - 1), F.lit(0))
    longer = F.when(kind.isin("family", "email"), F.concat(
        F.regexp_extract(entity, "^[^@]*", 0), F.repeat(F.lit("la"), extra), F.regexp_extract(entity, "@.*$", 0))
    ).otherwise(F.concat(entity, F.repeat(F.lit("0"), extra)))
    kept = F.when(kind == "email", F.length(F.regexp_extract(entity, r"\.[a-z]+$", 0))).otherwise(0)  # the top domain

    def letter(char, place):
        found = F.when(place >= F.length(longer) - kept, char)
        found = found.when((kind == "secret") & char.rlike("[0-9a-f]"), _pick("0123456789abcdef", _number(digest, place)))
        found = found.when((kind == "secret") & char.rlike("[A-F]") & entity.rlike("^[0-9A-Fa-f]{32,}"),
                           _pick("ABCDEF", _number(digest, place)))  # a hex number in mixed case
        found = found.when((kind == "iban") & (place < 2), char)
        for class_, letters in ALPHABETS.items():
            pattern = class_ if class_.startswith("[") else "[" + class_.replace("\\\\", "\\") + "]"
            found = found.when(char.rlike(pattern), _pick(letters, _number(digest, place)))
        return found.otherwise(char)

    spelled = F.array_join(F.transform(F.filter(F.split(longer, ""), lambda c: c != ""), letter), "")
    octets = F.array_join(F.transform(F.split(entity, r"\."), lambda part, i: (
        F.when((F.length(part) == 3) | (extra > 0), 100 + F.pmod(_number(digest, i), F.lit(156)))
        .when(F.length(part) == 2, 10 + F.pmod(_number(digest, i), F.lit(90)))
        .otherwise(F.pmod(_number(digest, i), F.lit(10)))).cast("string")), ".")
    return F.when(kind == "ip", octets).otherwise(spelled)


def _given_names(key: str) -> dict[str, str]:
    """Each given name's stand-in: the lists are turned by a number of places that the key decides."""
    turn = 1 + sum(key.encode()) % (len(MALE) - 1)
    return {name: names[(i + turn) % len(names)] for names in (MALE, FEMALE) for i, name in enumerate(names)}


def assign(entities: DataFrame, key: str) -> DataFrame:
    """``kind, entity, surrogate`` for distinct ``kind, entity`` rows; no two surrogates of a kind are equal."""
    real = entities.select("kind", F.col("entity").alias("surrogate"))
    todo, done = entities.withColumn("draw", F.lit(0)), None
    while True:
        tried = stored(todo.withColumn("surrogate", _draw(F.col("kind"), F.col("entity"), F.col("draw"), key)), "draws")
        taken = real if done is None else real.union(done.select("kind", "surrogate"))
        won = (tried.join(taken, ["kind", "surrogate"], "left_anti").groupBy("kind", "surrogate")
               .agg(F.min("entity").alias("entity")).select("kind", "entity", "surrogate"))
        done = stored(won if done is None else done.union(won), "surrogates")
        todo = tried.join(done, ["kind", "entity"], "left_anti").select("kind", "entity", (F.col("draw") + 1).alias("draw"))
        if todo.isEmpty():
            return done


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with stand-ins for personal data in ``text``, and ``replaced``, their number.

    Found are e-mail and IP addresses, phone, card, social-security and bank
    account numbers, access tokens, and names after a title or a common given
    name. All other columns pass through; texts without personal data, null and
    empty ones stay as they are.
    """
    keyed = with_row_keys(documents)
    mentions = (keyed.select("__id_key", "__text_key", F.posexplode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))))
                .withColumnsRenamed({"pos": "place", "col": "mention"}))
    mentions = stored(mentions, "mentions")
    kind = _kind(F.col("mention"))
    forms = stored(mentions.select("mention").distinct().withColumn("kind", kind)
                   .withColumn("entity", _entity(F.col("kind"), F.col("mention"))), "mention-forms")
    drawn = assign(forms.where("kind <> 'given'").select("kind", "entity").distinct(), key)
    given = F.create_map(*(F.lit(x) for pair in _given_names(key).items() for x in pair))
    # Digits go back into the layout of the mention, letters take its case.
    digits_before = lambda place: F.length(F.regexp_replace(F.substr("mention", F.lit(1), place), "[^0-9]", ""))
    layout = F.array_join(F.transform(F.filter(F.split("mention", ""), lambda c: c != ""), lambda char, place: F.when(
        char.rlike("[0-9]"), F.substr("surrogate", digits_before(place) + 1, F.lit(1))).otherwise(char)), "")
    rest = F.substr("surrogate", F.length("entity") + 1, F.length("surrogate"))
    written = (F.when(F.col("kind") == "given", given[F.col("mention")])
               .when(F.col("kind").isin("ssn", "card", "phone"), F.concat(layout, rest))
               .when(((F.col("kind") == "email") & (F.upper("mention") == F.col("mention")))
                     | _upper_hex(F.col("kind"), F.col("mention")), F.upper("surrogate"))
               .otherwise(F.col("surrogate")))
    written = stored(forms.join(drawn, ["kind", "entity"], "left").select("mention", written.alias("written")), "written")
    by_text = (join_small(mentions, written, ["mention"], "inner").groupBy("__id_key", "__text_key")
               .agg(F.sort_array(F.collect_set(F.struct("place", "written"))).alias("__written")))
    marked = join_small(keyed, stored(by_text, "replacements"), ["__id_key", "__text_key"])
    text = F.when(F.col("__written").isNull(), F.col("text")).otherwise(F.array_join(F.transform(
        F.split("text", ANY, -1), lambda part, i: F.concat(part, F.coalesce(F.get("__written", i)["written"], F.lit("")))), ""))
    return marked.select(*(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns
                           if c != "replaced"), F.coalesce(F.size("__written"), F.lit(0)).alias("replaced"))
