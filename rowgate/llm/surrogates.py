"""Replace personal data in documents with keyed, plausible surrogates.

The same entity always gets the same surrogate, in every document and form of
mention, and different entities get different ones:

* Digits of phone, card and social security numbers and IP addresses are
  permuted by a keyed Feistel network over all numbers of that length, so two
  numbers never share a surrogate.  Separators and the first digit stay.
* Mail addresses get a new name in a reserved domain, one for each old domain.
* Names after a title or "name is" or with a common given name get new names of the same
  script and gender, word by word, and so does every other mention of those
  words in the document: a person named in full and by surname stays one person.

The last two are drawn by hash; they are checked for collisions over the whole
corpus and drawn anew with another salt until there are none.

Only Spark's own expressions are used.  A missing text stays missing.
"""

from __future__ import annotations

import hashlib
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.columns import free_name
from rowgate.workspace import cut_lineage

MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"
NUMBER = (r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])"  # cards
          r"|\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)"  # phones
          r"|(?<![\d.-])\d{3}[ .-]\d{3}[.-]\d{4}(?![\d-]|\.\d)|(?<![\d.-])0\d(?:[ .-]?\d{2}){4}(?![\d-]|\.\d)"  # national phones
          r"|(?<![\d.-])0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}(?![\d-]|\.\d)"
          r"|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])")  # social security
#: Titles that tell a gender, with the script of the name.
MALE, FEMALE = "Mr|Herr|Monsieur|Señor|г-н", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|г-жа"
TITLE = rf"(?:{FEMALE}|{MALE}|Mx|Dr|Prof|Professor|Doctor|Sir|Rev|Judge|Docteur|Doktor|Sra|Sr|Dra|Доктор)"
#: Given names that tell a person without a title, and the gender.
FEMALE_GIVEN = ("Anna|Maria|Laura|Julia|Sarah|Emily|Emma|Linda|Susan|Karen|Jennifer|Jessica|Elizabeth|Barbara|Patricia|Nancy|"
                "Helen|Sophie|Camille|Claire|Isabelle|Nathalie|Katharina|Sabine|Ursula|Carmen|Lucía")
MALE_GIVEN = ("John|James|Robert|Michael|William|David|Richard|Joseph|Thomas|Charles|Daniel|Matthew|Anthony|Steven|Andrew|"
              "Paul|Peter|George|Kevin|Brian|Edward|Pierre|Jean|François|Nicolas|Hans|Klaus|Wolfgang|Jürgen|Stefan|Carlos|"
              "José|Juan|Miguel|Javier")
#: Words after which any name stands.
INTRODUCED = r"(?<=[Nn]ame is |[Nn]ame: )"
#: Surnames that are months too; alone, they are taken for the month.
MONTHS = ("March", "April", "May", "June", "August")
PART = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:\p{Lu}\p{Ll}+)*"
WORD = rf"{PART}(?:-{PART})*"
BETWEEN = r"(?:(?:(?:[A-ZА-Я]\.)+|van|von|der|den|de|del|la|le|du|di|da) )*"
PERSON = (rf"(?=[\p{{Lu}}г])(?<!\p{{L}})(?:(?:{TITLE}\.? )+{BETWEEN}{WORD}(?: {BETWEEN}{WORD}){{0,2}}"
          rf"|(?:{FEMALE_GIVEN}|{MALE_GIVEN})(?: {BETWEEN}{WORD}){{1,2}}"
          rf"|(?=\p{{Lu}}){INTRODUCED}{WORD}(?: {BETWEEN}{WORD}){{1,2}})")
#: A look at the next character spares most places in a text the longer attempts; PERSON begins with one too.
NUMBER_OR_PERSON = rf"(?=[\d+(])(?:{ADDRESS}|{NUMBER})|{PERSON}"

HEX = "0123456789abcdef"
NAME_LETTERS = 18  # 54 bits: among ten million names, two collide once in some 360 draws
LATIN, CYRILLIC = "bdfghjklmnprstvzaeiou", "бдфгхжклмнпрствзаеиоу"
INITIALS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ")


def _mail_or(text: Column, pattern: str) -> Column:
    """``pattern``, after that of mail addresses if ``text`` can have any."""
    return F.when(text.contains("@"), F.lit(f"{MAIL}|{pattern}")).otherwise(F.lit(pattern))


def _all_found(text: Column, pattern: Column) -> Column:
    return F.regexp_extract_all(text, F.concat(F.lit("("), pattern, F.lit(")")), F.lit(1))


def _digest(secret: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(secret), *parts), 256)


def _permuted(left: Column, right: Column, left_size: Column, right_size: Column, secret: str) -> tuple[Column, Column]:
    """A keyed one-to-one map of pairs below the given sizes."""
    for turn in range(4):
        shift = lambda of: F.conv(F.substring(_digest(secret, F.lit(turn), of), 1, 13), 16, 10).cast("long")
        if turn % 2:
            left = F.pmod(left + shift(right), left_size)
        else:
            right = F.pmod(right + shift(left), right_size)
    return left, right


def _other_number(found: Column, secret: str) -> Column:
    digits = F.regexp_replace(found, r"\D", "")
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - 1 - half
    tens = lambda n: F.pow(F.lit(10), n).cast("long")
    left, right = _permuted(F.substr(digits, F.lit(2), half).cast("long"), F.substr(digits, half + 2, rest).cast("long"),
                            tens(half), tens(rest), secret)
    new = F.concat(F.substring(digits, 1, 1), F.lpad(left.cast("string"), half, F.lit("0")),
                   F.lpad(right.cast("string"), rest, F.lit("0")))
    start = F.struct(F.lit("").alias("text"), new.alias("left"))
    refill = lambda done, c: F.when(c.rlike(r"\d"), F.struct(
        F.concat(done["text"], F.substring(done["left"], 1, 1)).alias("text"),
        F.substr(done["left"], F.lit(2)).alias("left"))).otherwise(
        F.struct(F.concat(done["text"], c).alias("text"), done["left"].alias("left")))
    return F.aggregate(F.split(found, ""), start, refill, lambda done: done["text"])


def _other_address(found: Column, secret: str) -> Column:
    octet = lambda i: F.split_part(found, F.lit("."), F.lit(i)).cast("long")
    size = F.lit(65536)
    left, right = _permuted(octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), size, size, secret)
    return F.concat_ws(".", *(x.cast("string") for half in (left, right) for x in (F.floor(half / 256), half % 256)))


def _other_mail(found: Column, secret: str) -> Column:
    letters = lambda digest, n: F.translate(F.substring(digest, 1, n), HEX, "bcdfghjkmnpqrtvw")
    low = F.lower(found)
    return F.concat(letters(_digest(secret, low), 14), F.lit("@"),
                    letters(_digest(secret, F.split_part(low, F.lit("@"), F.lit(2))), 12), F.lit(".example"))


def _other_initials(word: Column, secret: str) -> Column:
    turn = int(hashlib.sha256(secret.encode()).hexdigest(), 16) % 25 + 1
    return F.translate(word, "".join(INITIALS), "".join(letters[turn:] + letters[:turn] for letters in INITIALS))


def _renamed(found: Column, secret: str) -> Column:
    """The words of a name as ``(word, other)``; titles and small words stay."""
    words = F.split(found, " ")
    titles = F.size(F.filter(words, lambda word: word.rlike(rf"^{TITLE}\.?$")))
    given = F.get(words, titles)
    sounds_female = given.rlike(rf"^(?:{FEMALE_GIVEN})$") | (~given.rlike(rf"^(?:{MALE_GIVEN})$") & given.rlike("(?:a|а|ie|[clnt]e)$"))
    female = found.rlike(rf"^(?:{FEMALE})\.? ") | (~found.rlike(rf"^(?:{MALE})\.? ") & sounds_female)

    def renamed(word: Column, place: Column) -> Column:
        digest = _digest(secret, word)
        name = F.concat(*(F.translate(F.substring(digest, i, 1), HEX, "bdfghjklmnprstvz" if i % 2 else "aeioaeiouaeioaei")
                          for i in range(1, NAME_LETTERS + 1)))
        first = (place == titles) & (F.size(words) > titles + 1)
        name = F.when(first, F.concat(name, F.when(female, "na").otherwise("n"))).otherwise(name)
        name = F.when(word.rlike(r"\p{IsCyrillic}"), F.translate(name, LATIN, CYRILLIC)).otherwise(name)
        other = (F.when((place < titles) | word.rlike(r"^\p{Ll}"), word)
                 .when(word.endswith("."), _other_initials(word, secret)).otherwise(F.initcap(name)))
        return F.struct(word.alias("word"), other.alias("other"))

    return F.transform(words, renamed)


def _other_person(found: Column, secret: str) -> Column:
    return F.array_join(F.transform(_renamed(found, secret), lambda pair: pair["other"]), " ")


def surrogate(found: Column, secret: str) -> Column:
    """The surrogate of one detected entity."""
    return (F.when(found.contains("@"), _other_mail(found, secret))
            .when(found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), _other_address(found, secret))
            .when(found.rlike(r"^\p{L}"), _other_person(found, secret))
            .otherwise(_other_number(found, secret)))


def clear_secret(docs: DataFrame, secret: str, text: str = "text") -> str:
    """``secret``, salted if need be so that no two mail addresses or names share a surrogate."""
    drawn = docs.select(F.explode(_all_found(F.col(text), _mail_or(F.col(text), PERSON))).alias("found"))
    drawn = cut_lineage(drawn.select(F.when(F.col("found").contains("@"), F.lower("found")).otherwise(F.col("found"))
                                     .alias("found")).distinct())
    for salt in count():
        salted = f"{secret}:{salt}" if salt else secret
        clashes = drawn.groupBy(surrogate(F.col("found"), salted)).count().where("count > 1")
        if clashes.isEmpty():
            return salted


def replace_personal_data(docs: DataFrame, secret: str, *, text: str = "text", column: str = "n_entities") -> DataFrame:
    """All documents with surrogates in ``text``, and the number of entities replaced in ``column``."""
    salted = clear_secret(docs, secret, text)
    docs = docs.drop(column)
    names, pattern = free_name(docs, "surrogate_names"), free_name(docs, "surrogate_pattern")

    # A document's names, word by word, are looked for in the rest of it too.
    people = F.array_distinct(_all_found(F.col(text), F.lit(PERSON)))
    pairs = F.filter(F.flatten(F.transform(people, lambda x: _renamed(x, salted))),
                     lambda pair: (pair["word"] != pair["other"]) & ~pair["word"].endswith(".") & ~pair["word"].isin(*MONTHS))
    docs = docs.withColumn(names, pairs)
    mention = F.concat(F.lit(r"|(?=\p{Lu})(?<!\p{L})(?:"), F.array_join(F.array_distinct(F.col(names)["word"]), "|"), F.lit(r")(?!\p{L})"))
    docs = docs.withColumn(pattern, F.concat(_mail_or(F.col(text), NUMBER_OR_PERSON), F.when(F.size(names) > 0, mention).otherwise("")))

    found = _all_found(F.col(text), F.col(pattern))
    docs = docs.withColumn(column, found)
    known = lambda x: F.get(F.filter(names, lambda pair: pair["word"] == x), F.lit(0))["other"]
    others = F.concat(F.transform(column, lambda x: F.coalesce(known(x), surrogate(x, salted))), F.array(F.lit("")))
    pieces = F.split(F.col(text), F.col(pattern), -1)
    new = F.array_join(F.zip_with(pieces, others, lambda piece, other: F.concat(piece, other)), "")
    return docs.withColumn(text, F.when(F.size(column) > 0, new).otherwise(F.col(text))).withColumn(
        column, F.coalesce(F.size(column), F.lit(0))).drop(names, pattern)
