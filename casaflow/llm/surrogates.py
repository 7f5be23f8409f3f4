"""Replace personal data by keyed surrogates of the same kind and format.

Found are e-mail addresses, phone, card and social-security numbers, account numbers (IBAN), IPv4
addresses, access tokens and names after a form of address. Each distinct value gets one surrogate
for the whole corpus, so mentions that refer to one another still do, and a check over all surrogates
gives two values never the same one. The words of a name are also replaced where they stand without a
form of address in the same document. Digits stay digits and letters keep their case; names keep the
gender of the form of address and the script they are written in.
"""

from __future__ import annotations

import hashlib
import os
import secrets
import unicodedata
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casaflow.llm.identity import KEY, with_key

_ALNUM = r"\p{L}\p{N}"
#: What may stand between the groups of a phone number.
_GAP = r"[\p{Zs}\p{P}\p{S}]{0,8}"
#: National phone numbers, as they are grouped in several countries. Dates and numbers with thousands marks look different.
_NATIONAL = "|".join([
    r"0[1-9](?:(?<pair>[ .-])\d\d)(?:\k<pair>\d\d){3}",  # 01 23 45 67 89
    r"(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?[/–-] ?| ))(?=(?:[ -]?\d){5,8}(?!\d))\d{2,8}(?:[ -](?!0[1-9]\d+[ /-])\d{2,5}){0,3}",  # 0171 2345678
    r"0[1-9][ -](?:\d{7,8}|\d{3,4} \d{4})",  # 06 12345678
    r"(?<!\d )[4-9]\d\d(?<three>[ -])\d{3}\k<three>\d{3}(?! \d{3}(?!\d))",  # 612 345 678
    r"[6-9]\d\d(?<two>[ -])\d\d\k<two>\d\d\k<two>\d\d",  # 612 34 56 78
    r"9\d \d{3} \d\d \d\d",  # 91 234 56 78
    r"[236]\d\d[ -]\d{7}",  # 210 1234567
    r"8[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]\d\d[ -]\d\d",  # 8 (912) 345-67-89
])
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_MEN = "Mr|Herrn|Herr|Señor|Monsieur|Signor|Господин|Κύριος"
_WOMEN = "Mrs|Ms|Miss|Frau|Señora|Madame|Signora|Госпожа|Κυρία"
_TITLE = rf"(?:{_MEN}|{_WOMEN}|Dr|Prof)"
#: Further titles that may follow a form of address, as in "Frau Dr. med. Müller".
_TITLES = rf"{_TITLE}\.?(?:[ -](?:{_TITLE}|Professor(?:in)?|Doktor|Doctor|Ing|med|phil|jur|rer|nat|h|c)(?![\p{{L}}\p{{M}}])\.?)*+"
#: Capitalised words that begin a sentence or follow a name without being part of it.
_NO_NAME = ("The|This|That|These|Those|He|She|It|We|You|They|His|Her|Their|In|On|At|As|And|But|Or|If|When|While|After|Before|For|From|To|Of|"
            "Der|Die|Das|Ein|Eine|Er|Sie|Es|Wir|Und|Aber|Im|Am|Als|Wenn|Nach|Le|Les|Il|Elle|Et|Mais|Dans|El|Los|Las|Ella|Pero|En|"
            "Lui|Lei|Ma|Он|Она|Они|Но|И|В|На|Ο|Η|Το|Και|Αυτός|Αυτή")
_WORD = rf"(?!(?:{_TITLE}|{_NO_NAME})(?![\p{{L}}\p{{M}}]))\p{{Lu}}[\p{{L}}\p{{M}}]++"
_INITIAL = rf"\p{{Lu}}(?:\.|['’](?=\p{{Lu}}\p{{L}})|(?= {_WORD}))"
_PARTICLE = r"(?:van|von|der|den|de|del|della|la|le|di|da|dos|du|zu|zur|al|el|bin|ibn|ter|ten|y|e)[ -]|d['’]"
#: Any number of names and initials, with particles before them.
_NAME = rf"(?:{_PARTICLE}){{0,3}}(?:{_WORD}|{_INITIAL})(?:[ -]?(?:{_PARTICLE}){{0,3}}(?:{_WORD}|{_INITIAL}))*+"
#: A capitalised word and the initials before it, which may be a name found elsewhere in the document.
_MENTION = rf"(?<![{_ALNUM}\p{{M}}])(?:\p{{Lu}}\.[ -]?)*+\p{{Lu}}[\p{{L}}\p{{M}}]++"

#: Each kind's pattern; where several match at one place, the first does.
PATTERNS = {
    "email": rf"(?<![{_ALNUM}._%+-])[{_ALNUM}._%+-]++@[{_ALNUM}-]+(?:\.[{_ALNUM}-]+){{0,8}}\.\p{{L}}{{2,}}",
    "token": rf"(?<![{_ALNUM}])(?:[0-9a-fA-F]{{32,}}|AKIA[0-9A-Z]{{16}}|gh[pousr]_[0-9A-Za-z]{{36,}}|sk-[0-9A-Za-z]{{20,}})(?![{_ALNUM}])",
    "phone": rf"(?<![{_ALNUM}])(?:\+\d{{1,3}}{_GAP})?\(\d{{2,4}}\){_GAP}\d{{3}}{_GAP}\d{{4}}(?!\d)"
             rf"|(?<![{_ALNUM}])\+\d{{1,3}}(?:[ .-]?\d{{2,4}}){{3,5}}(?!\d)|(?<![\d.-])\d{{3}}([-. ])\d{{3}}\1\d{{4}}(?![\d-])"
             rf"|(?<![{_ALNUM}])(?<!\d[.,-])(?:{_NATIONAL})(?![{_ALNUM}]|[.,-]\d)",
    "ip": rf"(?<![{_ALNUM}.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "iban": rf"(?<![{_ALNUM}])[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[A-Z0-9]{{1,3}})?(?![{_ALNUM}])",
    "card": r"(?<!\d)(?:\d[ -]?){12,18}\d(?!\d)",
    "person": rf"(?<![{_ALNUM}]){_TITLES} {_NAME}",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
#: A cheap test that every text with a match passes: all kinds but names hold a digit or an at sign.
MAY_MATCH = rf"[0-9@]|{_TITLE}\.?[ -]\p{{L}}"

#: Parts that surrogate names are built from, and their endings for men, women and surnames.
_SYLLABLES = {
    "latin": "ba de fi go ka le mi no pa re si to ve wi ja du".split(),
    "cyrillic": "ба де фи го ка ле ми но па ре си то ве за да лу".split(),
    "greek": "βα δε φι γο κα λε μι νο πα ρε σι το βε ζα δα λυ".split(),
}
_ENDINGS = {
    "latin": {"man": "n", "woman": "na", "surname": "ler"},
    "cyrillic": {"man": "н", "woman": "на", "surname": "ленко"},
    "greek": {"man": "νος", "woman": "να", "surname": "λάκη"},
}


def _kind(found: Column) -> Column:
    """Which pattern a found text matches as a whole."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(found.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def _name_parts(found: Column) -> tuple[Column, Column, Column, Column]:
    """Titles, first names and surname (with initials after it) of a found name, and the first names' kind."""
    title = F.regexp_extract(found, rf"^{_TITLES} ", 0)
    name = F.substr(found, F.length(title) + 1)
    surname = F.regexp_extract(name, r"[^ ]*\p{Lu}[\p{L}\p{M}]+[^ ]*(?: ?\p{Lu}\.)*$", 0)
    first = F.substr(name, F.lit(1), F.length(name) - F.length(surname))
    return title, first, surname, F.when(title.rlike(rf"(?:{_WOMEN})[ .]"), F.lit("woman:")).otherwise(F.lit("man:"))


def _entities(found: Column) -> Column:
    """The values to replace in a found text, each as "kind:value"; a name gives one for each word."""
    kind = _kind(found)
    _, first, surname, gender = _name_parts(found)

    def words(text: Column, kind: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(r"\p{Lu}[\p{L}\p{M}]+"), F.lit(0)), lambda word: F.concat(kind, word))

    return (F.when(kind == "person", F.concat(words(first, gender), words(surname, F.lit("surname:"))))
            .otherwise(F.array(F.concat(kind, F.lit(":"), found))))


def _other_initials(text: Column, key: str) -> Column:
    """Each capital replaced by another of its script; no two by the same."""
    scripts = defaultdict(list)
    for letter in map(chr, range(0x590)):
        if unicodedata.category(letter) == "Lu":
            scripts["ASCII" if letter.isascii() else unicodedata.name(letter).split()[0]].append(letter)
    for own in scripts.values():
        own.sort(key=lambda letter: hashlib.sha256(f"{key}\0{letter}".encode()).digest())
    return F.translate(text, "".join(x for own in scripts.values() for x in own),
                       "".join(x for own in scripts.values() for x in own[1:] + own[:1]))


def _surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate of one "kind:value"; every attempt gives another."""
    seed = F.sha2(F.concat_ws("\0", F.lit(key), entity, attempt.cast("string")), 256)
    kind, value = F.substring_index(entity, ":", 1), F.expr("substring(entity, locate(':', entity) + 1)")

    def draw(i: Column | int, below: int) -> Column:
        return F.pmod(F.xxhash64(seed, F.lit(i) if isinstance(i, int) else i), F.lit(below)).cast("int")

    def pick(letters: str, i: Column) -> Column:
        return F.substr(F.lit(letters), draw(i, len(letters)) + 1, F.lit(1))

    def same_format(text: Column) -> Column:
        """Each digit and letter replaced by another of its sort; the rest stays."""
        digits, small, capital = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        hexadecimal = text.rlike("^[0-9a-fA-F]{32,}$")
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: (
            F.when(c.rlike("[0-9]"), pick(digits, i))
            .when(c.rlike(r"\p{Lu}"), F.when(hexadecimal, pick("ABCDEF", i)).otherwise(pick(capital, i)))
            .when(c.rlike(r"\p{L}"), F.when(hexadecimal, pick("abcdef", i)).otherwise(pick(small, i))).otherwise(c))), "")

    def name(script: str) -> Column:
        ending = F.create_map(*[F.lit(x) for pair in _ENDINGS[script].items() for x in pair])[kind]
        parts = F.transform(F.sequence(F.lit(1), attempt + 3),
                            lambda i: F.get(F.lit(_SYLLABLES[script]), draw(i, len(_SYLLABLES[script]))))
        plain = F.initcap(F.concat(F.array_join(parts, ""), ending))
        return F.when((F.upper(value) == value) & (F.length(value) > 1), F.upper(plain)).otherwise(plain)

    return (F.when(kind == "email", F.concat(same_format(F.substring_index(value, "@", 1)), F.lit("@"),
                                             F.array_join(F.transform(F.lit(list(range(100, 108))), lambda i: pick("abcdefghijklmnopqrstuvwxyz", i)), ""),
                                             F.lit(".example")))
            .when(kind == "ip", F.array_join(F.transform(F.lit([0, 1, 2, 3]), lambda i: (draw(i, 254) + 1).cast("string")), "."))
            .when(kind.isin("man", "woman", "surname"), F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic"))
                  .when(value.rlike(r"\p{IsGreek}"), name("greek")).otherwise(name("latin")))
            # A country code or the letters that mark a token's issuer are part of the format.
            .when(value.rlike(r"^(?:\+\d|AKIA|gh._|sk-)"), F.concat(F.regexp_extract(value, r"^(?:\+\d|AKIA|gh._|sk-)", 0),
                                                               same_format(F.regexp_replace(value, r"^(?:\+\d|AKIA|gh._|sk-)", ""))))
            .otherwise(same_format(value)))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct "kind:value" in column ``entity``, no two alike.

    A surrogate that two values share, or that is itself a value found in the corpus, goes to nobody
    or to the value that held it first; the others draw again until all differ.
    """
    table = entities.select("entity").distinct().withColumn("attempt", F.lit(0)).checkpoint()
    while True:
        drawn = table.withColumn("surrogate", _surrogate(F.col("entity"), F.col("attempt"), key)).checkpoint()
        holders = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "entity")).alias("holder"), F.count("*").alias("n"))
        real = table.select(F.expr("substring(entity, locate(':', entity) + 1)").alias("surrogate")).distinct()
        shared = (holders.where(F.col("n") > 1).select("surrogate", F.col("holder.entity").alias("holder"))
                  .unionByName(holders.join(real, "surrogate", "left_semi").select("surrogate", F.lit(None).cast("string").alias("holder")))
                  .groupBy("surrogate").agg(F.when(F.count("holder") == F.count("*"), F.min("holder")).alias("holder")))
        again = (drawn.join(shared, "surrogate").where(~F.col("entity").eqNullSafe(F.col("holder")))
                 .select("entity", F.lit(1).alias("more")).checkpoint())
        if again.isEmpty():
            return drawn.select("entity", "surrogate")
        table = (table.join(again, "entity", "left")
                 .select("entity", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt")).checkpoint())


def secret_key() -> str:
    """The key in SURROGATE_KEY, which makes runs agree, or else a random one that nobody can test guesses with."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in their texts, and ``n_replaced`` (places changed) added.

    ``documents`` needs doc_id and text; all other columns pass through, and an n_replaced of the input
    is replaced. Every row stays; null, empty and clean texts come back unchanged. The same ``key``
    gives the same surrogates for the same corpus; without it they can't be traced back.
    """
    keyed = with_key(documents)
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    with_mentions = f"{ANY}|(?:{_MENTION})"
    mentions = (keyed.where(F.col("text").rlike(MAY_MATCH)).select(*KEY, F.explode(F.array_distinct(found)).alias("found"))
                .select(*KEY, F.explode(_entities(F.col("found"))).alias("entity")).distinct().checkpoint())
    table = surrogate_table(mentions, key)
    own = (mentions.join(table, "entity").groupBy(*KEY)
           .agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_surrogates")))

    def surrogate(word: Column, *kinds: Column | str) -> Column:
        return F.coalesce(*[F.col("_surrogates")[F.concat(F.lit(kind) if isinstance(kind, str) else kind, word)] for kind in kinds])

    def renamed(name: Column, kind: Column | str) -> Column:
        parts = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}]+|[^\p{L}\p{M}]+"), F.lit(0))
        return F.array_join(F.transform(parts, lambda part: F.coalesce(
            surrogate(part, kind), F.when(F.length(part) == 1, _other_initials(part, key)), part)), "")

    def mention(found: Column) -> Column:
        word = F.regexp_extract(found, r"[\p{L}\p{M}]+$", 0)
        kinds = ("surname:", "woman:", "man:")
        # A name may carry the s of a genitive.
        new = F.coalesce(surrogate(word, *kinds), F.when(word.endswith("s"), F.concat(surrogate(F.regexp_replace(word, "s$", ""), *kinds), F.lit("s"))))
        initials = F.substr(found, F.lit(1), F.length(found) - F.length(word))
        return F.coalesce(F.concat(_other_initials(initials, key), new), found)

    def replaced(found: Column) -> Column:
        kind = _kind(found)
        title, first, surname, gender = _name_parts(found)
        return (F.when(kind == "person", F.concat(title, renamed(first, gender), renamed(surname, "surname:")))
                .when(kind.isNull(), mention(found)).otherwise(surrogate(found, F.concat(kind, F.lit(":")))))

    changed = F.col("_surrogates").isNotNull()
    named = F.exists(F.map_keys("_surrogates"), lambda entity: entity.startswith("surname:"))
    joined = (keyed.join(own, list(KEY), "left")
              .withColumns({"_found": F.when(named, F.regexp_extract_all("text", F.lit(with_mentions), F.lit(0))).when(changed, found),
                            "_between": F.when(named, F.split("text", with_mentions, -1)).when(changed, F.split("text", ANY, -1))})
              .withColumn("_new", F.transform("_found", replaced)))
    text = F.array_join(F.transform("_between", lambda between, i: F.concat(between, F.coalesce(F.get("_new", i), F.lit("")))), "")
    places = F.size(F.filter(F.zip_with("_found", "_new", lambda old, new: old != new), lambda differs: differs))
    return (joined.withColumns({"text": F.when(changed, text).otherwise(F.col("text")),
                                "n_replaced": F.when(changed, places).otherwise(0)})
            .select(*documents.drop("n_replaced").columns, "n_replaced"))
