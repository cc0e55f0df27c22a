"""Keyed surrogates for personal data and secrets in texts.

Every e-mail address, phone number, IP address, card, account or social security
number, access key, password and titled name is replaced by an invented one of the
same kind: digits stay digits, letters keep their case and script, separators stay
in place, card numbers keep a valid check digit and names keep their gender.

The replacement is a keyed function of the entity, however it is written: a number with
other separators, an address in other case, a person with or without first names.  So
the same entity gets the same surrogate in every document.  Before texts are changed,
the surrogates of all entities are checked: none may equal another one's surrogate or
a real entity.
Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import discard, materialize, row_key, spread, table

MALE = ("Mr", "Herr", "Monsieur", "Sr", "Señor", "Господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Sra", "Señora", "Госпожа")
NEUTRAL = ("Dr", "Prof")
TITLES = "|".join((*MALE, *FEMALE, *NEUTRAL))

#: What stands before a secret, in any case and also at the end of a longer name (``DB_PASSWORD``).
#: The first part passes over words without a sign of assignment, which is much faster.
LABEL = r"(?=[\w-]++[\"']? ?[=:])(?i:\w*(?:password|passwd|token|secret|api[_-]?key))[\"']? ?[=:] ?[\"']?"

#: What is looked for, in order of precedence.  Quantifiers before an @ are possessive,
#: so that very long words are read once.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": rf"{LABEL}[^\s\"'<>]{{8,}}",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d.-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\d-])"
            r"|(?<![\d.-])\d{4}[ -]\d{6}[ -]\d{5}(?![\d-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
             r"|(?<![\d.-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\d-])",
    "name": rf"(?<!\p{{L}})(?:{TITLES})\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+){{0,2}}",
}
ANY = rf"(?<!\w)(?:{'|'.join(PATTERNS.values())})"
#: Texts without a match of this hold no entity; it is much faster to test.
HINT = rf"[0-9@=:]|AKIA|ASIA|(?<!\p{{L}})(?:{TITLES})\.? "

#: Country calling codes: those of one and two digits, then all others.
CALLING_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: An entity whose form has too few values to give it one of its own tries no more than this.
ATTEMPTS = 40

#: First names for surrogates, by script and gender.
FIRST_NAMES = {
    ("latin", "male"): "Adrian Bruno Carlo Dario Emil Felix Gustav Hugo Ivo Jonas Leon Marco Nils Otto Paul Tom",
    ("latin", "female"): "Alma Bella Clara Dora Elsa Flora Greta Helen Ida Julia Lena Maria Nora Olga Paula Tina",
    ("latin", "neutral"): "Alex Andrea Charlie Chris Jean Jo Kim Lee Luca Max Nicola Noa Pat Robin Sam Toni",
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Денис Егор Иван Игорь Кирилл Леонид Марк Олег Павел Роман Семён Юрий",
    ("cyrillic", "female"): "Алла Анна Вера Дарья Елена Зоя Инна Ирина Лидия Мария Нина Ольга Раиса Софья Тамара Юлия",
    ("cyrillic", "neutral"): "Саша Женя Валя Слава Паша Шура Тоша Вася Тёма Лёня Миша Гриша Коля Петя Толя Федя",
}
SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va we zi lu",
             "cyrillic": "ба де фи го ка ле ми но па ре си то ва ве зи лу"}
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзийклмнопрстуфхцчшщыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЫЬЭЮЯ")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def kind_of(entity: Column) -> Column:
    """The name of the first pattern that fits the whole entity."""
    found = F.lit("other")
    for kind, pattern in reversed(PATTERNS.items()):
        found = F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(kind)).otherwise(found)
    return found


def _byte(digest: Column, at: Column) -> Column:
    """Number ``at`` (from 0, starting over at the end) of the 64 bytes of a hexadecimal digest."""
    pair = digest.substr(((at % 64) * 2 + 1).cast("int"), F.lit(2))
    return F.conv(pair, 16, 10).cast("int")


def _pick(alphabet: str, number: Column) -> Column:
    return F.lit(alphabet).substr((number % len(alphabet) + 1).cast("int"), F.lit(1))


def _word(words: str, number: Column) -> Column:
    choices = words.split()
    return F.element_at(F.array(*map(F.lit, choices)), (number % len(choices) + 1).cast("int"))


def _scrambled(text: Column, digest: Column, keep: Column | int = 0) -> Column:
    """Another text of the same form: letters and digits after the first ``keep`` characters are replaced in kind.

    Other characters stay and don't count, so a number gets the same digits with any separators.
    """
    changed = text.substr(F.lit(1) + keep, F.length(text))
    hexadecimal = changed.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")

    def replaced(char: Column, number: Column) -> Column:
        out = F.when(char.rlike(r"\p{Lu}"), _pick(ALPHABETS[2], number)).when(
            char.rlike(r"\p{L}"), _pick(ALPHABETS[1], number)).otherwise(char)
        for alphabet in ALPHABETS:
            out = F.when(F.instr(F.lit(alphabet), char) > 0, _pick(alphabet, number)).otherwise(out)
        return F.when(hexadecimal & char.between("a", "f"), _pick("abcdef", number)).when(
            hexadecimal & char.between("A", "F"), _pick("ABCDEF", number)).otherwise(out)

    def append(done: Column, char: Column) -> Column:
        counts = char.rlike(r"[\p{L}\p{N}]").cast("int")
        return F.struct(F.concat(done["text"], replaced(char, _byte(digest, done["n"]))).alias("text"),
                        (done["n"] + counts).alias("n"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"))
    return F.concat(text.substr(F.lit(1), F.lit(0) + keep),
                    F.aggregate(F.split(changed, ""), start, append, lambda done: done["text"]))


def _email(entity: Column, digest: Column) -> Column:
    """The mailbox and the first part of the host change; the domain is one reserved for examples."""
    host = _scrambled(F.regexp_extract(entity, "@([^.]+)", 1), F.reverse(digest))
    domain = _word("com net org", _byte(digest, F.lit(40)))
    return F.concat(_scrambled(F.substring_index(entity, "@", 1), digest), F.lit("@"),
                    host, F.lit(".example."), domain)


def _ip(digest: Column) -> Column:
    """An address of the range 240.0.0.0/4, which no network uses."""
    parts = [_byte(digest, F.lit(k)) for k in range(4)]
    return F.concat_ws(".", parts[0] % 16 + 240, *parts[1:])


def _card(entity: Column, digest: Column) -> Column:
    """Keeps the first digit, which names the network, and ends in a valid check digit."""
    number = _scrambled(entity, digest, 1)
    digits = F.reverse(F.regexp_replace(number, r"\D", ""))

    def weighed(total: Column, at: Column) -> Column:
        digit = digits.substr(at, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(at % 2 == 1, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(2), F.length(digits)), F.lit(0), weighed)
    return F.concat(number.substr(F.lit(1), F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _replaced(kind: Column, text: Column, digest: Column) -> Column:
    """The surrogate of anything but a name, in the format of ``text``."""
    country = F.length(F.regexp_extract(text, CALLING_CODE, 0))
    label = F.length(F.regexp_extract(text, f"^{LABEL}", 0))
    keep = (F.when(kind == "secret", label).when(kind == "phone", country).when(kind == "iban", 2)
            .when(kind == "access_key", 4).otherwise(0))
    return (F.when(kind == "email", _email(text, digest)).when(kind == "ip", _ip(digest))
            .when(kind == "card", _card(text, digest)).otherwise(_scrambled(text, digest, keep)))


def _name_words(entity: Column) -> tuple[Column, Column, Column]:
    """A titled name's title, its first names, and its surname without a possessive ending."""
    title = F.regexp_extract(entity, rf"^(?:{TITLES})\.? ", 0)
    words = F.split(F.regexp_replace(entity.substr(F.length(title) + 1, F.length(entity)), "'s?$", ""), " ")
    return title, F.slice(words, 1, F.size(words) - 1), F.element_at(words, -1)


def identities(entity: Column, kind: Column) -> Column:
    """What an entity is, however it is written: its kind and its plain form.

    A name has two: the surname, which all bearers share, and after it the gender and first names.
    """
    title, firsts, last = _name_words(entity)
    plain = F.regexp_replace(title, r"[. ]", "")
    gender = F.when(plain.isin(*MALE), "male").when(plain.isin(*FEMALE), "female").otherwise("neutral")
    surname = F.concat(F.lit("name "), F.lower(last))
    digits = F.regexp_replace(entity, r"\D", "")
    form = (F.when(kind == "email", F.lower(entity)).when(kind == "card", digits)
            .when(kind == "phone", F.concat(F.when(entity.startswith("+"), "+").otherwise("+1"), digits))
            .when(kind == "iban", F.replace(entity, F.lit(" "), F.lit("")))
            .when(kind == "secret", F.regexp_replace(entity, f"^{LABEL}", "")).otherwise(entity))
    return F.when(kind == "name", F.array(surname, F.concat_ws(" ", surname, gender, F.lower(F.array_join(firsts, " "))))
                  ).otherwise(F.array(F.concat(kind, F.lit(" "), form)))


def _digest(identity: Column, attempt: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), identity), 512)


def _surname(identity: Column, attempt: Column, digest: Column) -> Column:
    """A surname of four syllables, and one more for each further attempt."""
    def spelled(script: str) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(20), attempt + 23),
                                        lambda k: _word(SYLLABLES[script], _byte(digest, k))), "")

    return F.initcap(F.when(identity.rlike(r"\p{IsCyrillic}"), spelled("cyrillic")).otherwise(spelled("latin")))


def _first_names(identity: Column, attempt: Column, digest: Column) -> Column:
    """As many first names of the same gender and script; from the second attempt on they are double names."""
    words = F.split(identity, " ")
    choices = F.lit("")
    for (script, gender), names in FIRST_NAMES.items():
        fits = (identity.rlike(r"\p{IsCyrillic}") == F.lit(script == "cyrillic")) & (words[2] == gender)
        choices = F.when(fits, F.lit(names)).otherwise(choices)
    one = lambda k: F.element_at(F.split(choices, " "), (_byte(digest, k) % 16 + 1).cast("int"))
    joined = lambda word, k: F.array_join(F.transform(
        F.sequence(F.lit(0), F.floor(attempt / 2).cast("int")), lambda more: one(k + more * 2)), "-")
    return F.array_join(F.transform(F.filter(F.slice(words, 4, 9), lambda word: word != ""), joined), " ")


def surrogate(entity: Column, attempts: Column, key: str) -> Column:
    """The replacement of an entity; other ``attempts``, one for each of its identities, give another one."""
    def written(kind: Column) -> Column:
        return _let(identities(entity, kind), lambda known: F.when(kind == "name", named(known)).otherwise(
            _let(_digest(known[0], attempts[0], key), lambda digest: _replaced(kind, entity, digest))))

    def named(known: Column) -> Column:
        title, firsts, last = _name_words(entity)
        surname = _let(_digest(known[0], attempts[0], key), lambda d: _surname(known[0], attempts[0], d))
        second, more = F.get(known, F.lit(1)), F.get(attempts, F.lit(1))
        given = _let(_digest(second, more, key), lambda d: _first_names(second, more, d))
        surname = F.when((last == F.upper(last)) & (F.length(last) > 1), F.upper(surname)).otherwise(surname)
        return F.concat(title, F.when(F.size(firsts) > 0, F.concat(given, F.lit(" "))).otherwise(""), surname,
                        F.regexp_extract(entity, "'s?$", 0))

    return _let(kind_of(entity), written)


def _new_identity(identity: Column, attempt: Column, key: str) -> Column:
    """The identity that a surrogate stands for, to be compared with others."""
    kind, words = F.substring_index(identity, " ", 1), F.split(identity, " ")
    form = identity.substr(F.length(kind) + 2, F.length(identity))

    def changed(digest: Column) -> Column:
        first_names = F.concat_ws(" ", F.slice(words, 1, 3), F.lower(_first_names(identity, attempt, digest)))
        return F.when((kind == "name") & (F.size(words) == 2), F.concat(
            F.lit("name "), F.lower(_surname(identity, attempt, digest)))).when(kind == "name", first_names).otherwise(
            F.concat(kind, F.lit(" "), _replaced(kind, form, digest)))

    return _let(_digest(identity, attempt, key), changed)


def settle_identities(identities: DataFrame, key: str) -> DataFrame:
    """The attempt (``identity``, ``attempt``) that gives each distinct identity a surrogate of its own.

    Of identities with equal surrogates the one with the fewest attempts keeps it; the
    others, and those whose surrogate is a real entity, try again.
    """
    first = F.lit(0)
    given = materialize(spread(identities.select("identity").distinct()).select(
        "identity", first.alias("attempt"), _new_identity(F.col("identity"), first, key).alias("given")), "given")
    while True:
        keeper = given.groupBy("given").agg(
            F.count(F.lit(1)).alias("n"), F.min_by("identity", F.struct("attempt", "identity")).alias("keeper"))
        twice = given.join(keeper.where("n > 1"), "given").where("identity <> keeper").select("identity")
        real = given.join(given.select(F.col("identity").alias("given")), "given", "left_semi").select("identity")
        again = materialize(twice.unionByName(real).distinct().join(
            given.where(F.col("attempt") < ATTEMPTS).select("identity"), "identity", "left_semi")
            .withColumn("more", F.lit(1)), "again")
        if again.isEmpty():
            return given.select("identity", "attempt")
        # The attempt is settled in a step of its own, so that the surrogate is worked out from the stored number.
        counted = given.join(again, "identity", "left").select(
            "identity", "given", "more", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt"))
        tried = materialize(counted.select("identity", "attempt", F.when(F.col("more").isNull(), F.col("given")).otherwise(
            _new_identity(F.col("identity"), F.col("attempt"), key)).alias("given")), "given")
        discard(given, again)
        given = tried


def settle_collisions(entities: DataFrame, key: str) -> DataFrame:
    """Each distinct ``entity`` with the ``attempts`` that ``surrogate`` needs to keep all surrogates distinct."""
    entity = F.col("entity")
    known = entities.select("entity").distinct().select("entity", F.posexplode(identities(entity, kind_of(entity))).alias(
        "place", "identity"))
    settled = settle_identities(known, key)
    return known.join(settled, "identity").groupBy("entity").agg(
        F.sort_array(F.collect_list(F.struct("place", "attempt")))["attempt"].alias("attempt"))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in ``text`` and ``n_replaced``, the number of entities replaced.

    Null texts stay null, and repeated rows are changed alike.  A column named
    ``n_replaced`` is replaced.  Texts are read twice and never shuffled: only entities
    that needed a further attempt are joined back, and these are rare.
    """
    found = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).otherwise(
        F.array().cast("array<string>"))
    entity = F.col("entity")
    hits = materialize(
        documents.select(row_key().alias("row"), F.explode(F.array_distinct(found)).alias("entity"))
        .select("row", F.explode(identities(entity, kind_of(entity))).alias("identity")), "entities")
    retried = settle_identities(hits, key).where("attempt > 0")
    special = materialize(hits.distinct().join(retried, "identity").groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("identity", "attempt"))).alias("attempts")), "retried")
    own = [c for c in documents.columns if c != "n_replaced"]
    joined = documents.select(F.struct(*own).alias("document"), "text", row_key().alias("row"), found.alias("found")).join(
        special, "row", "left")

    def attempts(entity: Column) -> Column:
        return F.when(F.col("attempts").isNull(), F.array(F.lit(0), F.lit(0))).otherwise(F.transform(
            identities(entity, kind_of(entity)), lambda known: F.coalesce(F.element_at("attempts", known), F.lit(0))))

    replaced = F.transform("found", lambda entity, k: F.concat(
        F.element_at("parts", k + 1), _let(attempts(entity), lambda tried: surrogate(entity, tried, key))))
    changed = F.concat(F.array_join(replaced, ""), F.element_at("parts", -1))
    hit = F.size("found") > 0
    return (joined.withColumn("parts", F.when(hit, F.split("text", ANY, -1)))
            .withColumn("text", F.when(hit, changed).otherwise(F.col("text")))
            .select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in own],
                    F.when(hit, F.size("found")).otherwise(0).alias("n_replaced")))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` with its personal data and secrets replaced."""
    return replace_personal_data(table(spark, folder, "documents"), key="corpus")
