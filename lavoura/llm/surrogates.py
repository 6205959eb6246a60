"""Replace personal data by consistent stand-ins of the same kind and format.

E-mail addresses, phone, card, account and national id numbers, IP addresses, credentials and
titled names are found by pattern, and names then wherever else they stand in the same text. Every distinct value gets a stand-in derived from a secret key: digits stay
digits, letters keep their script, card and account numbers keep valid check digits, names
keep gender and script. Stand-ins are checked against each other and against the values that occur, and
drawn again where they collide, so different values stay different and one value reads the
same in every document and format. All steps are DataFrame expressions.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura.llm.words import read
from lavoura.operators.barrier import derived_columns_barrier
from lavoura.session import checkpointed

DEFAULT_KEY = "set a secret key of your own"
# Draws of the value's own length; every later draw is one character longer than the one before.
SAME_LENGTH_DRAWS = 4

MALE_TITLES = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Senhor", "Sr", "Господин", "господин")
FEMALE_TITLES = (
    "Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Señorita", "Senhora", "Sra", "Dra",
    "Profa", "Госпожа", "госпожа")
NEUTRAL_TITLES = (
    "Dr", "Prof", "Doctor", "Professor", "Doktor", "Docteur", "Professeur", "Profesor", "Доктор", "доктор", "Профессор",
    "профессор")
_TITLE = "|".join(MALE_TITLES + FEMALE_TITLES + NEUTRAL_TITLES)
# Words with a capital that follow a title or name without being part of it.
_NO_NAME = (
    "The|An|And|But|He|She|It|They|We|You|In|On|At|To|Of|For|From|If|As|Is|Was|Has|This|That|When|Then|President|Speaker|"
    "Der|Die|Das|Er|Sie|Es|Und|Im|Am|Le|La|Les|Il|Elle|Et|El|Los|Las|Él|Ella|Y|Он|Она|Они|И|В|На|Но")
_NAME_WORD = rf"(?!(?:{_NO_NAME}|{_TITLE})(?![\p{{L}}\p{{M}}'’]))\p{{Lu}}(?:['’]\p{{Lu}})?[\p{{L}}\p{{M}}]++"
# Repeated groups are possessive and few: Java's matcher takes a stack frame for each repeat that it may have to give
# back, and an endless run of titles or initials would be read again from each of them.
_INITIALS = r"(?:\p{Lu}(?:\. ?| )){0,8}+"
_PARTICLES = r"(?:(?:von|van|der|den|de|del|della|di|da|do|dos|das|du|la|le|zu|ten|ter|al|el|bin|ibn) |d['’]|al-|el-){0,8}+"
_NAME_GROUP = rf"{_INITIALS}{_PARTICLES}{_NAME_WORD}(?:-{_NAME_WORD}){{0,8}}+"

_EMAIL = r"(?<![\p{L}\p{M}\p{N}_.+-])[\p{L}\p{M}\p{N}_.+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,30}+"
_TITLES = rf"(?:(?:{_TITLE})(?:\.\s?|\s)){{1,8}}+"
_NAME = rf"\b{_TITLES}{_NAME_GROUP}(?: {_NAME_GROUP}){{0,3}}"
# A name word in running text, with the initials before it.
_UNTITLED = rf"(?<![\p{{L}}\p{{M}}\p{{N}}_])(?:\p{{Lu}}\. ?){{0,8}}+{_NAME_WORD}(?!\p{{N}})"
# The name of a credential up to its sign, with the quotes of JSON, also of JSON within a string.
_CREDENTIAL_NAME = r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)\\?["']?\s?[=:]\s?"""
_CREDENTIAL = (
    rf"""(?<![A-Za-z0-9]){_CREDENTIAL_NAME}(?:\\?"[^"\s\\]{{6,}}|\\?'[^'\s\\]{{6,}}|[\w/+-]{{6,}})""")
_KEY = r"\b(?:AKIA[0-9A-Z]{16}|[0-9a-f]{32,64})\b"
_ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)"
_ADDRESS_6 = (
    r"(?<![\w:.])(?i:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe[89ab][0-9a-f])"
    r"(?:(?::[0-9A-Fa-f]{1,4}){7}|(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:]|\.\d)")
_DIGIT = r"(?:[ .()/-]{0,2}\d)"
# National numbers that are written with their leading 0, as in France and in Germany.
_TRUNK_PHONE = r"0(?:[1-9](?:[ .-]\d{2}){4}|\d{2,4}[ /-]\d{6,8})"
_PHONE = "|".join((
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b",
    rf"(?<![\w+])\+(?:[17]{_DIGIT}{{10}}|3[34]{_DIGIT}{{9}}|[1-9]{_DIGIT}{{7,14}})(?!\d)",
    r"\(\d{2,5}\) ?\d{4,5}[ -]\d{4}\b",
    rf"(?<![\w.,+-]){_TRUNK_PHONE}\b",
))
_CARD = r"\b(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})\b"
# United States, Brazil, United Kingdom, France.
_NATIONAL_ID = (
    r"(?<![\w.-])(?:\d{3}-\d{2}-\d{4}|\d{3}\.\d{3}\.\d{3}-\d{2}|[A-CEGHJ-PR-TW-Z]{2} ?\d{2} ?\d{2} ?\d{2} ?[A-D]"
    r"|[12] \d{2} (?:0[1-9]|1[0-2]) \d{2} \d{3} \d{3} \d{2})(?![\w-])")
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FO|FI|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|XK|LT|LU", 21: "HR|LV|LI|CH",
    22: "BH|BG|CR|GE|DE|IE|ME|RS|GB|VA", 23: "GI|IL|AE|TL|IQ", 24: "AD|CZ|MD|PK|RO|SA|SK|ES|SE|TN|VG", 25: "PT|ST|LY",
    26: "IS|TR", 27: "FR|GR|IT|MR|MC|SM|BI|DJ", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU", 31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN = r"(?<!\w)(?=[A-Z]{2}\d\d)(?:%s)(?!\w)" % "|".join(
    rf"(?:{countries})\d\d(?: ?[0-9A-Z]){{{length - 4}}}" for length, countries in _IBAN_COUNTRIES.items())
PATTERN = "|".join((
    _EMAIL, _NAME, _CREDENTIAL, _KEY, _IBAN, _ADDRESS_6, _ADDRESS, _NATIONAL_ID, _PHONE, _CARD))

# Signs of which every match of PATTERN has at least one; most texts have none and need no closer look.
_SIGN = r"[0-9@=:]"
_WORD_SIGN = rf"\b(?:{_TITLE}|AKIA|[a-f]{{32}})"

# Letters that stand-ins are made of: (letters to replace, letters to draw from).
_ALPHABETS = (
    ("0-9", "0123456789"), ("a-z", "abcdefghijklmnopqrstuvwxyz"), ("A-Z", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("à-öø-ÿ", "àâäçéèêëîïñóôöùûü"), (r"\p{IsCyrillic}", "абвгдежзийклмнопрстуфхцчшщъыьэюя"),
    (r"\p{IsGreek}", "αβγδεζηθικλμνξοπρστυφχψω"), (r"\p{IsLatin}", "ąćčďęěğłńňőřśšťűźżž"),
    (r"\p{IsHan}", "天地人山水火木金土日月星云雨风花草树石田"), (r"\p{IsArabic}", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטיכלמנסעפצקרשת"), (r"\p{IsHangul}", "가나다라마바사아자차카타파하"),
    (r"\p{IsHiragana}\p{IsKatakana}", "あいうえおかきくけこさしすせそたちつてと"), (r"\p{IsDevanagari}", "कखगघचछजझटठडढतथदधनपफबभमयरलवसह"),
    (r"\p{N}", "0123456789"), (r"\p{L}\p{M}", "abcdefghijklmnopqrstuvwxyz"),
)
_INITIAL_ALPHABETS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "ÀÁÂÄÅÇÈÉÊÍÎÑÓÔÖØÚÛÜŁŚŠŻŽ")


def mentions(text: Column) -> Column:
    """Every piece of personal data in a text, in order."""
    return F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))


def _kind(mention: Column) -> Column:
    whole = lambda pattern: mention.rlike(f"^(?:{pattern})$")
    return (
        F.when(whole(_EMAIL), "email").when(whole(_NAME), "name").when(whole(_CREDENTIAL), "credential")
        .when(whole(_KEY), "credential").when(whole(_IBAN), "iban").when(whole(_ADDRESS_6), "address 6")
        .when(whole(_ADDRESS), "address").when(whole(_NATIONAL_ID), "national id").when(whole(_CARD), "card")
        .otherwise("phone"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _check_sum(digits: Column) -> Column:
    """Luhn sum modulo 10 of a string of digits."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda digit, at: F.when(
        at % 2 == 1, 2 * digit.cast("int") - F.when(digit.cast("int") > 4, 9).otherwise(0)).otherwise(digit.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10


def _remainder(account: Column) -> Column:
    """An IBAN modulo 97, its first four characters read last and letters as 10 to 35; 1 if it is right."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, sign: F.when(
        sign.rlike("[0-9]"), rest * 10 + F.ascii(sign) - 48).otherwise(rest * 100 + F.ascii(sign) - 55) % 97)


def _full_address(address: Column) -> Column:
    """All eight groups of an IPv6 address, four digits each."""
    groups = lambda side: F.filter(F.split(side, ":"), lambda group: group != "")
    start = groups(F.substring_index(address, "::", 1))
    end = F.when(F.contains(address, F.lit("::")), groups(F.substring_index(address, "::", -1))).otherwise(F.array())
    zeros = F.array_repeat(F.lit("0"), 8 - F.size(start) - F.size(end))
    return F.array_join(F.transform(F.concat(start, zeros, end), lambda group: F.lpad(group, 4, "0")), ":")


# What a mention keeps as it is: the title, the name of a credential, the country code.
_PREFIX = {
    "name": f"^{_TITLES}", "credential": rf"""^(?:AKIA|{_CREDENTIAL_NAME}\\?["']?)""",
    "phone": (
        r"^\+(?:\d{1,3}(?= ?\()|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}|\d{1,2})(?:[ .-]?\(0\))?"
        rf"|^0(?={_TRUNK_PHONE[1:]}$)"),
}


def _described(forms: DataFrame) -> DataFrame:
    """Add kind, prefix, body and parts: the (kind, value) pairs that a mention names.

    A value is free of format, so +1 (212) 555-0100 and 212-555-0100 name the same phone. Every
    word of a name is a part, so a surname by itself keeps its stand-in.
    """
    kind, body = F.col("kind"), F.col("body")
    prefix = reduce(lambda done, item: done.when(kind == item[0], F.regexp_extract("mention", item[1], 0)),
                    _PREFIX.items(), F.when(F.lit(False), "")).otherwise("")
    titled = lambda titles: F.col("prefix").rlike(rf"(?<!\p{{L}})(?:{'|'.join(titles)})(?!\p{{L}})")
    gender = F.when(titled(FEMALE_TITLES), "female").when(titled(MALE_TITLES), "male").otherwise("given")
    words = lambda text: F.regexp_extract_all(text, F.lit(_NAME_WORD), F.lit(0))
    given = F.size(words(F.regexp_extract(body, f"^{_INITIALS}{_NAME_WORD}(?:-{_NAME_WORD}){{0,8}}+(?= )", 0)))
    part = lambda name, value: F.struct(name.alias("kind"), value.alias("value"))
    single = (
        F.when(kind.isin("phone", "card"), _digits(body)).when(kind == "email", F.lower(body))
        .when(kind.isin("iban", "national id"), F.regexp_replace(body, "[^0-9A-Z]", ""))
        .when(kind == "address 6", _full_address(F.lower(body))).otherwise(body))
    parts = F.when(kind != "name", F.array(part(kind, single))).otherwise(F.transform(
        words(body), lambda word, at: part(F.when(at < given, gender).otherwise("surname"), F.lower(word))))
    # Each step refers to the columns of the one before many times, so they stay apart in the plan.
    for name, column in (("kind", _kind(F.col("mention"))), ("prefix", prefix),
                         ("body", F.expr("substring(mention, length(prefix) + 1)")), ("parts", parts)):
        forms = derived_columns_barrier(forms.withColumn(name, column))
    return (
        forms.where(body.rlike(r"[\p{L}\p{N}]") & ((kind != "card") | (_check_sum(_digits(body)) == 0)))
        .where((kind != "iban") | (_remainder(F.col("parts")[0]["value"]) == 1))
    )


def _card(value: Column, replaced: Column) -> Column:
    """A card number with the value's first digit, other digits from replaced and a right check digit."""
    start = F.transform(F.array(replaced), lambda digits: F.concat(
        F.substring(value, 1, 1), F.substring(digits, F.lit(2), F.length(value) - 2)))
    return F.transform(start, lambda digits: F.concat(
        digits, ((10 - _check_sum(F.concat(digits, F.lit("0")))) % 10).cast("string")))[0]


def _account(value: Column, replaced: Column) -> Column:
    """An IBAN of the value's country with the other signs from replaced and right check digits."""
    start = F.concat(F.substring(value, 1, 2), F.lit("00"), F.substring(replaced, F.lit(5), F.length(value)))
    return F.overlay(start, F.lpad((98 - _remainder(start)).cast("string"), 2, "0"), 3, 2)


def _with_stand_in(values: DataFrame, key: str, draw: int) -> DataFrame:
    """Add the draw-th stand-in of each (kind, value), from a keyed hash.

    Later draws are longer, so there are always more stand-ins than values.
    """
    kind, value, extra = F.col("kind"), F.col("longer"), max(0, draw + 1 - SAME_LENGTH_DRAWS)
    stream, replaced = F.col("stream"), F.col("replaced")
    rows = derived_columns_barrier(values.select(
        "*", F.concat("value", F.lit("0" * extra)).alias("longer"),
        F.sha2(F.concat_ws("\x00", F.lit(key), kind, "value", F.lit(str(draw))), 256).alias("stream")))
    number = lambda at: F.conv(F.substring(stream, 2 * (at % 32) + 1, F.lit(2)), 16, 10).cast("int")
    pick = lambda letters, at: F.substring(letters, number(at) % F.length(letters) + 1, F.lit(1))
    alphabet = lambda old: reduce(lambda done, item: done.when(old.rlike(f"[{item[0]}]"), item[1]), _ALPHABETS, F.when(F.lit(False), "")) \
        .otherwise("")
    letters = F.transform(F.split(value, ""), lambda old: F.struct(old.alias("old"), alphabet(old).alias("new")))
    letter = F.transform(letters, lambda sign, at: F.when(sign["new"] == "", sign["old"]).otherwise(pick(sign["new"], at)))
    rows = derived_columns_barrier(rows.withColumn("replaced", F.array_join(letter, "")))

    hexadecimal = F.substring(F.concat(stream, F.sha2(stream, 256)), F.lit(1), F.length(value))
    address = F.concat_ws(".", number(F.lit(0)) % 223 + 1, number(F.lit(1)), number(F.lit(2)), number(F.lit(3)))
    address_6 = F.concat(F.lit("2001:db8"), *(F.concat(F.lit(":"), F.substring(stream, 4 * i + 1, 4)) for i in range(6)))
    syllables = lambda onsets, vowels: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(2 * (3 + draw) - 1)), lambda at: pick(
        F.when(at % 2 == 0, onsets).otherwise(vowels), at)), "")
    ending = lambda female, male, surname: F.when(kind == "female", female).when(kind == "male", male).otherwise(surname)
    name = F.when(value.rlike(r"\p{IsCyrillic}"), F.concat(syllables("бвгдзклмнпрст", "аеиоу"), ending("на", "н", "ров"))) \
        .otherwise(F.concat(syllables("bdfgklmnprstvz", "aeiou"), ending("na", "n", "rell")))
    return rows.withColumn("stand_in", (
        F.when(kind == "email", F.concat(F.substring_index(replaced, "@", 1), F.lit("@"), F.substring(stream, 33, 8), F.lit(".example.org")))
        .when(kind == "address", address_6 if extra else address).when(kind == "address 6", address_6)
        .when(kind.isin("female", "male", "surname"), name)
        .when((kind == "credential") & value.rlike("^[0-9a-f]+$"), hexadecimal)
        .when(kind == "card", _card(value, replaced)).when(kind == "iban", _account(value, replaced)).otherwise(replaced))
    ).drop("longer", "stream", "replaced")


def assigned(values: DataFrame, key: str) -> DataFrame:
    """A stand-in for each distinct (kind, value) that no other value has and that isn't a value itself.

    Values whose draw is taken draw again from a larger space, until every value has its own;
    each round works on the few that are left.
    """
    values = checkpointed(values)
    taken, left, done = values.select("kind", F.col("value").alias("stand_in")), values, []
    for draw in count():
        first = Window.partitionBy("kind", "stand_in").orderBy("value")
        drawn = _with_stand_in(left, key, draw).withColumn("place", F.row_number().over(first))
        drawn = checkpointed(drawn.join(taken.withColumn("used", F.lit(True)), ["kind", "stand_in"], "left"))
        free = (F.col("place") == 1) & F.col("used").isNull()
        settled = drawn.where(free).select("kind", "value", "stand_in")
        done.append(settled)
        left = drawn.where(~free).select("kind", "value")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, done)
        taken = taken.unionByName(settled.select("kind", "stand_in"))


def _other_initials(text: Column, key: str) -> Column:
    """Text with every capital letter changed for another one, different letters for different ones."""
    turn = int(hashlib.sha256(key.encode()).hexdigest(), 16)
    turned = [letters[n:] + letters[:n] for letters in _INITIAL_ALPHABETS for n in [1 + turn % (len(letters) - 1)]]
    return F.translate(text, "".join(_INITIAL_ALPHABETS), "".join(turned))


def _formatted(key: str) -> Column:
    """The stand-ins of a mention's parts in the mention's own format."""
    body, new = F.col("body"), F.col("new")
    written = lambda text: F.length(F.regexp_replace(text, "[^0-9A-Z]", ""))
    refilled = F.array_join(F.transform(F.split(body, ""), lambda sign, at: F.when(
        sign.rlike("[0-9A-Z]"), F.substring(new[0], written(F.substring(body, F.lit(1), at + 1)), F.lit(1))).otherwise(sign)), "")
    refilled = F.concat(refilled, F.substring(new[0], written(body) + 1, F.length(new[0])))
    name = F.array_join(F.zip_with(F.split(body, _NAME_WORD), new, lambda between, word: F.concat(
        _other_initials(between, key), F.coalesce(F.initcap(word), F.lit("")))), "")
    return F.concat("prefix", F.when(F.col("kind").isin("phone", "card", "iban", "national id"), refilled)
                    .when(F.col("kind") == "name", name).otherwise(new[0]))


def replacements(found: DataFrame, key: str) -> DataFrame:
    """(mention, replacement, names) of every distinct mention; names has the (word, new) of each word of a name.

    A given name that has only a doctor's or professor's title takes the gender that it has
    elsewhere, so that it keeps its stand-in.
    """
    forms = checkpointed(_described(found.select("mention").distinct()))
    parts = forms.select("mention", F.posexplode("parts").alias("at", "part")).select("mention", "at", "part.*")
    genders = parts.where(F.col("kind").isin("female", "male")).groupBy("value").agg(F.min("kind").alias("gender"))
    parts = parts.where("kind != 'given'").unionByName(
        parts.where("kind = 'given'").join(genders, "value", "left")
        .select("mention", "at", F.coalesce("gender", F.lit("male")).alias("kind"), "value"))
    news = parts.join(assigned(parts.select("kind", "value").distinct(), key), ["kind", "value"]).groupBy("mention").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "stand_in"))), lambda part: part["stand_in"]).alias("new"))
    names = F.when(F.col("kind") == "name", F.zip_with("parts", "new", lambda part, new: F.struct(
        part["value"].alias("word"), F.initcap(new).alias("new"))))
    return forms.join(news, "mention").select("mention", _formatted(key).alias("replacement"), names.alias("names"))


def _without_names(text: Column, own: Column, key: str) -> Column:
    """Text with the own names, which are in lower case, replaced by those of new_by_name."""
    def replaced(between: Column, found: Column) -> Column:
        word = F.regexp_replace(found, r"^(?:\p{Lu}\. ?)++", "")
        initials = F.substring(found, F.lit(1), F.length(found) - F.length(word))
        new = F.when(F.array_contains(own, F.lower(word)), F.col("new_by_name")[F.lower(word)])
        return F.concat(between, F.coalesce(F.concat(_other_initials(initials, key), new), found, F.lit("")))

    return F.array_join(F.zip_with(
        F.split(text, _UNTITLED), F.regexp_extract_all(text, F.lit(_UNTITLED), F.lit(0)), replaced), "")


def with_stand_ins(docs: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """The documents with personal data in text replaced; all columns and rows are kept.

    A name is known by a title. Its words are then replaced in all of that text, with or without
    a title, but not in inflected forms.

    Only documents that hold personal data take part in a join. Null and empty texts stay as
    they are. Repeated rows, and null ids, are replaced alike. 13 to 19 digits count as a card
    number, and account numbers as such, only if their check digits are right.
    """
    text, own_text = F.col("text"), F.col("row")["text"]
    suspect = F.coalesce((text.rlike(_SIGN) | text.rlike(_WORD_SIGN)) & text.rlike(PATTERN), F.lit(False))
    # Rows without an id are told apart by their text.
    place = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), text))
    touched = docs.where(suspect).select(F.struct(*docs.columns).alias("row"), place.alias("place"))
    found = checkpointed(touched.select("place", F.explode(F.array_distinct(mentions(own_text))).alias("mention")))
    by_document = found.join(replacements(found, key), "mention").groupBy("place").agg(
        F.map_from_entries(F.collect_set(F.struct("mention", "replacement"))).alias("new_by_mention"),
        F.array_sort(F.flatten(F.collect_set("names"))).alias("names"))
    first = F.filter("names", lambda name, at: (at == 0) | (name["word"] != F.get("names", at - 1)["word"]))
    by_document = by_document.select("place", "new_by_mention", F.map_from_entries(first).alias("new_by_name"))
    titled = F.array_join(F.regexp_extract_all(own_text, F.lit(_NAME), F.lit(0)), "\n")
    own = F.when(F.size("new_by_name") > 0, F.transform(
        F.regexp_extract_all(titled, F.lit(_NAME_WORD), F.lit(0)), lambda word: F.lower(word)))
    parted = derived_columns_barrier(touched.join(by_document, "place", "left").select(
        "row", "new_by_mention", "new_by_name", own.alias("own_names"),
        F.when(F.col("new_by_mention").isNotNull(), F.split(own_text, PATTERN)).alias("between"), mentions(own_text).alias("mentions")))
    text = F.array_join(F.zip_with("between", "mentions", lambda between, mention: F.concat(
        F.when(F.size("own_names") > 0, _without_names(between, F.col("own_names"), key)).otherwise(between),
        F.coalesce(F.col("new_by_mention")[mention], mention, F.lit("")))), "")
    replaced = parted.select(F.col("row").withField("text", F.coalesce(text, own_text)).alias("row")).select("row.*")
    return docs.where(~suspect).unionByName(replaced)


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's id and its text with stand-ins for personal data."""
    return with_stand_ins(read(spark, folder, "documents").select("doc_id", "text"))
