"""Personal data and secrets replaced by invented ones of the same kind.

A replacement follows from a key and the value alone, so a value has the same one in every
document and in each of its spellings, and looks like it: digits stay digits, letters keep their case and script, given names
their gender. Replacements are checked over the whole corpus: no two values share
one, and none is a value that occurs.

People are recognised by a title. Each word of such a name is then replaced wherever it
stands capitalised in the same document, so that a text still tells who is who.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.llm.texts import once, settled, whole_text

_HE = "Mr|Mister|Sir|Herr|Herrn|Señor|Sr|Monsieur|Signor|г-н|господин"
_SHE = "Mrs|Ms|Miss|Madam|Frau|Señora|Señorita|Sra|Srta|Madame|Mme|Mlle|Mademoiselle|Signora|г-жа|госпожа"
_TITLE = f"{_HE}|{_SHE}|Mx|Dr|Dra|Doctor|Doktor|Docteur|Doctora|Prof|Professor|Professorin|Professeur|Profesor|Profesora|Rev|Reverend|Judge|Senator|Captain|Capt|Lt|Sgt|доктор|профессор"
_PARTICLE = "(?:(?:von|vom|van|der|den|de|del|la|las|los|du|des|di|da|dos|zu|zur|ter|bin|ibn|al)[ \u00a0]|d['’]|al-)"
#: Capitalised words that follow a name or an initial without being part of it.
_NO_NAME = (
    "The|This|That|An|He|She|It|They|We|You|His|Her|In|On|At|And|But|Then|When|Is|Was|Has|Der|Die|Das|Den|Dem|Ein|Eine|Er|Sie|Es|Wir|Ich|Ihr|Ihre|Ihnen|Im|Am|Und|Aber|"
    "El|La|Los|Las|Un|Una|En|Pero|Le|Les|Une|Il|Elle|Ils|Nous|Vous|Dans|Mais|Он|Она|Они|Мы|Вы|Вам|Это|Но|На|По"
)
_INITIALS = r"(?:\p{Lu}\.[ \u00a0]?){0,8}"
_WORD = r"(?<![\p{L}\p{M}])\p{Lu}(?:[\p{L}\p{M}]|['’](?!s(?!\p{L}))\p{L})++"
_NAME = rf"(?!(?:{_TITLE}|{_NO_NAME})(?!\p{{L}})){_WORD}"
_INITIALS_AND_WORD = rf"(?<![\p{{L}}\p{{M}}]){_INITIALS}{_WORD}"
#: A person: titles, then initials, names and particles.
_PERSON = rf"(?<![\p{{L}}\p{{N}}])(?=[{''.join(sorted({t[0] for t in _TITLE.split('|')}))}])(?:(?:{_TITLE})(?:\.\s{{0,2}}|\s{{1,2}})){{1,8}}(?:{_PARTICLE}{{0,3}}(?:{_NAME}|\p{{Lu}}(?:\.|(?=[ \u00a0])))[ \u00a0-]?){{1,16}}"

_ALONE, _ENDS = r"(?<![\p{L}0-9+]|[0-9][.,:/-])", r"(?![\p{L}0-9]|[.,:/-][0-9])"
_PHONES = (
    # +1 (555) 555-1234, (030) 1234567, 8 (495) 123-45-67
    r"(?<![0-9+])(?:\+?[0-9]{1,3}[ .-]?)?\([0-9]{2,5}\)[ .-]?(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]{3,4}[ .-]?[0-9]{3,4})(?![0-9])",
    # +33 6 12 34 56 78, +44 (0)20 7946 0958
    r"(?<![0-9+])\+[0-9]{1,3}(?:[ .-]?\(0\))?(?:[ .-]?[0-9])?(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])",
    # 212-555-0142, 555.123.4567, 1-212-555-0142
    rf"{_ALONE}(?:1[ .-])?[0-9]{{3}}(?:-[0-9]{{3}}-|\.[0-9]{{3}}\.| [0-9]{{3}} )[0-9]{{4}}{_ENDS}",
    # 06 12 34 56 78
    rf"{_ALONE}0[1-9](?:(?: [0-9]{{2}}){{4}}|(?:\.[0-9]{{2}}){{4}}|(?:-[0-9]{{2}}){{4}}){_ENDS}",
    # 030 1234567, 0171/1234567, 020 7946 0958, 044 668 18 00, 089 12 34 56
    rf"{_ALONE}0[1-9][0-9]{{1,3}}(?: ?[/-] ?| )(?:[0-9]{{3,4}}[ -]?[0-9]{{3,4}}|[0-9]{{3}}(?: [0-9]{{2}}){{2}}|[0-9]{{2}}(?: [0-9]{{2}}){{2,3}}){_ENDS}",
    # 612 34 56 78, 8 495 123-45-67
    rf"{_ALONE}(?:[679][0-9]{{2}}(?: [0-9]{{2}}){{3}}|8[ -][0-9]{{3}}[ -][0-9]{{3}}-[0-9]{{2}}-[0-9]{{2}}){_ENDS}",
)

#: Kind -> pattern. Where several fit at one place, the first wins.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": r"(?<![A-Za-z0-9])(?:(?=[a-f]*[0-9])[0-9a-f]{32,}|(?=[A-F]*[0-9])[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9]{20,})(?![A-Za-z0-9])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![A-Za-z0-9])",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "phone": "|".join(_PHONES),
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[3-6][0-9]{3}([ -])[0-9]{4}\g[0-9]{4}\g[0-9]{4})(?![0-9])",
}
#: How a phone number begins that names its country.
_COUNTRY_CODE = r"^(?:\+[0-9]{1,3}(?=[ .(-])(?:[ .-]?\(0\))?|\+1(?=[0-9]{10}$)|1[ .-](?=\(?[0-9]{3}\)?[ .-]))"
#: Every text with a value of some kind or a person has one of these.
_HINT = rf"[@0-9]|AKIA|gh[pousr]_|sk-|{_PERSON}"

#: Kinds of names; the last is for given names after a title of either gender.
NAME_KINDS = ("his_name", "her_name", "surname", "given_name")
#: Initials are exchanged within these, and invented names begin accordingly.
_ALPHABETS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", "ÁÀÂÄÅÇČÉÈÊËÍÎÑÓÔÖØŁŚŠÚÜŽ")
#: Beginnings, and endings by gender, of invented names.
_SYLLABLES = {
    "latin": ("ba be bi bo da de di do fa fe ga go ka ke ki ko la le li lo ma me mi mo na ne ni no pa pe ra re ri ro sa se si so ta te ti to va ve vi vo", {"his_name": "n", "her_name": "na", "surname": "r", "given_name": "l"}),
    "cyrillic": ("ба бе би бо ва ве ви во га го да де ди до ка ке ки ко ла ле ли ло ма ме ми мо на не ни но па пе ра ре ри ро са се си со та те ти то", {"his_name": "н", "her_name": "на", "surname": "ко", "given_name": "л"}),
}

#: Attempts in which an invented number has as many digits as the real one.
SAME_FORM = 4


def _pattern() -> str:
    """All kinds as one pattern, group k being the k-th kind."""
    groups, n = [], 0
    for pattern in KINDS.values():
        n += 1
        own = n
        if r"\g" in pattern:  # its separator is a group too
            n += 1
            pattern = pattern.replace(r"\g", rf"\{own + 1}")
        groups.append(f"({pattern})")
    return "|".join(groups)


def _groups() -> dict[str, int]:
    out, n = {}, 0
    for kind, pattern in KINDS.items():
        out[kind] = n = n + 1
        n += r"\g" in pattern
    return out


def found_values(text: Column) -> Column:
    """The values in a text in order: an array of (kind, value). A card without a valid check digit is a mere ``number``."""
    by_kind = {kind: F.regexp_extract_all(text, F.lit(_pattern()), F.lit(group)) for kind, group in _groups().items()}
    zipped = F.arrays_zip(*[values.alias(kind) for kind, values in by_kind.items()])
    no_card = lambda x: (x["card"] != "") & ~F.call_function("luhn_check", F.regexp_replace(x["card"], "[ -]", ""))
    kind = lambda x: F.when(no_card(x), "number").otherwise(F.coalesce(*[F.when(x[k] != "", F.lit(k)) for k in by_kind]))
    return F.transform(zipped, lambda x: F.struct(kind(x).alias("kind"), F.concat(*[x[k] for k in by_kind]).alias("value")))


def found_names(text: Column) -> Column:
    """The names of people in a text, each once: an array of (kind, value), values in small letters."""
    later = r"(?=.*[ \u00a0.]\p{Lu}[\p{L}'’])"
    named = lambda kind, person, pattern: F.transform(F.regexp_extract_all(person, F.lit(pattern), F.lit(0)), lambda w: F.struct(kind.alias("kind"), F.lower(w).alias("value")))
    titled = lambda person, titles: person.rlike(rf"(?<!\p{{L}})(?:{titles})(?!\p{{L}})")
    given = lambda person: F.when(titled(person, _HE), "his_name").when(titled(person, _SHE), "her_name").otherwise("given_name")
    people = F.regexp_extract_all(text, F.lit(_PERSON), F.lit(0))
    return F.array_distinct(F.flatten(F.transform(people, lambda p: F.concat(named(given(p), p, _NAME + later), named(F.lit("surname"), p, _NAME + later.replace("?=", "?!"))))))


def one_spelling(kind: Column, value: Column) -> Column:
    """The value as all its spellings are keyed.

    Case in e-mail addresses and separators in numbers don't count. A phone number has its country code
    apart; of those without one, only the form 212-555-0142 tells the country (1).
    """
    code = F.regexp_extract(value, _COUNTRY_CODE, 0)
    national = F.regexp_replace(F.substring(value, F.length(code) + 1, F.length(value)), "[^0-9]", "")
    country = F.when(code != "", F.regexp_extract(code, "[0-9]+", 0)).when(value.rlike(r"^\(?[2-9][0-9]{2}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$"), "1")
    return (
        F.when(kind == "email", F.lower(value))
        .when(kind == "phone", F.coalesce(F.concat(F.lit("+"), country, F.lit(" "), national), national))
        .when(kind.isin("card", "account"), F.regexp_replace(value, "[ -]", ""))
        .otherwise(value)
    )


def spelled_like(kind: Column, value: Column, new: Column) -> Column:
    """A surrogate of ``one_spelling`` with the capitals, separators and country code of the value it replaces."""
    letters = lambda text: F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    capitals = F.array_join(F.zip_with(letters(new), letters(F.substring_index(value, "@", 1)), lambda n, v: F.when(v.rlike(r"\p{Lu}"), F.upper(n)).otherwise(n)), "")
    code = F.when(kind == "phone", F.regexp_extract(value, _COUNTRY_CODE, 0)).otherwise("")
    start = F.struct(code.alias("out"), F.regexp_replace(new, r"^\+[0-9]{1,3} ", "").alias("left"))
    fill = lambda a, c: F.when(c.rlike("[0-9A-Z]"), F.struct(F.concat(a["out"], F.substring(a["left"], 1, 1)).alias("out"), F.substring(a["left"], F.lit(2), F.length(a["left"])).alias("left"))).otherwise(F.struct(F.concat(a["out"], c).alias("out"), a["left"].alias("left")))
    filled = F.aggregate(letters(F.substring(value, F.length(code) + 1, F.length(value))), start, fill, lambda a: F.concat(a["out"], a["left"]))
    return F.when(kind == "email", F.when(value == F.upper(value), F.upper(new)).otherwise(capitals)).when(kind.isin("phone", "card", "account"), filled).otherwise(new)


def _other_initials(letters: Column, key: str) -> Column:
    """Capital letters exchanged for others, which the key decides."""
    mixed = [sorted(letters, key=lambda c: sha256(f"{key}\n{c}".encode()).digest()) for letters in _ALPHABETS]
    return F.translate(letters, "".join(_ALPHABETS), "".join("".join(m) for m in mixed))


def _renamed(text: Column, names: Column, key: str) -> Column:
    """A text in pieces (before, word, hits), the words being those that ``names`` may replace."""
    pattern = F.lit(_INITIALS_AND_WORD)

    def new(found: Column) -> Column:
        word = F.regexp_extract(found, f"^{_INITIALS}(.*)$", 1)
        other = once(F.lower(word), lambda w: F.coalesce(F.try_element_at(names, w), F.concat(F.try_element_at(names, F.regexp_extract(w, "^(.*)s$", 1)), F.lit("s"))))
        written = lambda o: F.when(word == F.upper(word), F.upper(o)).otherwise(F.initcap(o))
        initials = _other_initials(F.regexp_extract(found, f"^({_INITIALS})", 1), key)
        return once(other, lambda o: F.when(o.isNull(), F.struct(found.alias("word"), F.lit(0).alias("hits"))).otherwise(F.struct(F.concat(initials, written(o)).alias("word"), F.lit(1).alias("hits"))))

    return F.zip_with(F.split(text, pattern, -1), F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), new), lambda a, b: F.struct(a.alias("before"), F.coalesce(b["word"], F.lit("")).alias("word"), F.coalesce(b["hits"], F.lit(0)).alias("hits")))


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """An invented value like ``value``; another one for each attempt.

    E-mail addresses and names get longer with each attempt. Numbers keep their form for
    ``SAME_FORM`` attempts, then get longer too, and network addresses become those of version 6. So
    there are ever more surrogates to choose from, however many values share a form.
    """
    longer = F.greatest(attempt - SAME_FORM + 1, F.lit(0))
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, attempt.cast("string")), 512)
    number = lambda i: F.conv(F.substring(digest, F.pmod(i * 2, F.lit(126)).cast("int") + 1, F.lit(3)), 16, 10).cast("int")
    pick = lambda letters, i: F.substring(F.lit(letters), F.pmod(number(i), F.lit(len(letters))) + 1, F.lit(1))
    alike = lambda low, high: lambda c, i: (
        F.when(c.rlike("[0-9]"), pick("0123456789", i))
        .when(c.rlike(r"\p{Lu}"), pick(high, i)).when(c.rlike(r"\p{L}"), pick(low, i)).otherwise(c)
    )
    shaped = lambda v, low="abcdefghijklmnopqrstuvwxyz": F.array_join(F.transform(F.regexp_extract_all(v, F.lit("(?s)."), F.lit(0)), alike(low, low.upper())), "")
    octets = F.concat_ws(".", (F.pmod(number(F.lit(0)), F.lit(223)) + 1), *[F.pmod(number(F.lit(k)), F.lit(256)) for k in (2, 4, 6)])
    octets = F.when(longer == 0, octets).otherwise(F.concat(F.lit("2001:db8"), F.regexp_replace(F.substring(digest, 1, 24), "(.{4})", ":$1")))
    prefix = F.regexp_extract(value, r"^(\+[0-9]{1,3}(?=[ .(-])|AKIA|gh[pousr]_|sk-|[A-Z]{2}(?=[0-9]{2} ?[0-9A-Z]{4}))", 1)
    rest = F.substring(value, F.length(prefix) + 1, F.length(value))

    def name(script: str) -> Column:
        parts, endings = _SYLLABLES[script]
        syllables = F.array(*[F.lit(s) for s in parts.split()])
        first = F.concat(F.lower(_other_initials(F.upper(F.substring(value, 1, 1)), key)), pick("aeio" if script == "latin" else "аеио", F.lit(0)))
        body = F.transform(F.sequence(F.lit(1), attempt + 3), lambda k: F.element_at(syllables, F.pmod(number(k * 2), F.size(syllables)) + 1))
        return F.concat(first, F.array_join(body, ""), F.coalesce(*[F.when(kind == k, e) for k, e in endings.items()]))

    with_check_digit = lambda body: F.concat(body, F.element_at(F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.call_function("luhn_check", F.concat(body, d))), 1))
    card = once(shaped(F.concat(F.substring(value, F.lit(2), F.length(value)), F.repeat(F.lit("0"), longer))), with_check_digit)

    return (
        F.when(kind == "email", F.concat(shaped(F.concat(F.substring_index(value, "@", 1), F.repeat(F.lit("x"), attempt), F.regexp_extract(value, r"(@.*)\.[^.]*$", 1))), F.lit(".example")))
        .when(kind == "address", octets)
        .when(kind == "card", card)
        .when(kind.isin(*NAME_KINDS), F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin")))
        .when((kind == "secret") & value.rlike("^[0-9a-fA-F]+$"), shaped(F.concat(value, F.repeat(F.lit("0"), longer)), "abcdef"))
        .otherwise(F.concat(prefix, shaped(F.concat(rest, F.repeat(F.lit("0"), longer)))))
    )


def _family(kind: Column) -> Column:
    """The kind; all kinds of names are one."""
    return F.when(kind.isin(*NAME_KINDS), "name").otherwise(kind)


def _with_one_kind(values: DataFrame) -> DataFrame:
    """(kind, value), each once; a name that is used as several kinds has the most frequent one, and a gender if it is known."""
    uses = values.groupBy(_family(F.col("kind")).alias("family"), "value", "kind").count()
    best = F.max_by("kind", F.struct(F.col("kind") != "given_name", "count", "kind"))
    return uses.groupBy("family", "value").agg(best.alias("kind")).select("kind", "value")


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct values, with all surrogates of a kind distinct and none of them a value.

    Whoever loses a surrogate to a smaller value, or would get one that occurs, tries again.
    """
    real = values.select(_family(F.col("kind")).alias("k"), F.col("value").alias("taken"))
    done, open_values, attempt = None, values, 0
    while True:
        tried = open_values.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.lit(attempt), key))
        used = real if done is None else real.union(done.select(_family(F.col("kind")), "surrogate"))
        free = tried.join(used, (_family(F.col("kind")) == F.col("k")) & (F.col("surrogate") == F.col("taken")), "left_anti")
        won = free.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate")
        done = settled(won if done is None else done.union(won))
        open_values = open_values.join(done, ["kind", "value"], "left_anti")
        if open_values.isEmpty():
            return done
        attempt += 1


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Every text with its personal data and secrets replaced: doc_id, text and n_replaced.

    Reads ``doc_id`` and ``text``; other columns are ignored. One row per input row; a null text comes back
    empty. The same key gives the same replacements for the same corpus; without the key they can't be
    traced back.
    """
    own = docs.select("doc_id", whole_text(F.col("text")).alias("text"))
    hint = F.col("text").rlike(_HINT)
    hinted = own.where(hint)
    # Rows equal in id and text have the same values, so they can share a key.
    doc = F.struct("doc_id", F.xxhash64("text").alias("text"))
    found = hinted.select(doc.alias("doc"), F.posexplode(F.concat(found_values(F.col("text")), found_names(F.col("text")))).alias("at", "v"))
    places = settled(found.select("doc", "at", "v.kind", one_spelling(F.col("v.kind"), F.col("v.value")).alias("value"), F.col("v.value").alias("written")).distinct())
    table = surrogate_table(_with_one_kind(places.where("kind <> 'number'")), key).select(_family(F.col("kind")).alias("family"), "value", "surrogate")
    name = F.col("family") == "name"
    written = F.coalesce(spelled_like(F.col("kind"), F.col("written"), F.col("surrogate")), F.col("written"))
    new = places.withColumn("family", _family(F.col("kind"))).join(table, ["family", "value"], "left").groupBy("doc").agg(
        F.sort_array(F.collect_list(F.when(~name, F.struct("at", written.alias("surrogate"))))).alias("new"),
        F.count_if(~name & F.col("surrogate").isNotNull()).alias("n_new"),
        F.map_from_entries(F.collect_set(F.when(name, F.struct("value", "surrogate")))).alias("names"),
    )

    # Only texts that may hold a value are shuffled.
    changed = hinted.withColumn("own", doc).join(new, F.col("own").eqNullSafe(F.col("doc")), "left")
    between = F.split("text", _pattern(), -1)
    rebuilt = lambda parts: F.array_join(F.flatten(F.zip_with(parts, F.col("new.surrogate"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = changed.withColumn("parts", F.when(F.size("names") > 0, F.transform(between, lambda part: _renamed(part, F.col("names"), key))))
    renamed = F.transform("parts", lambda pieces: F.array_join(F.flatten(F.transform(pieces, lambda p: F.array(p["before"], p["word"]))), ""))
    hits = F.aggregate(F.flatten("parts"), F.lit(0), lambda n, p: n + p["hits"])
    text = F.when(F.col("new").isNull(), F.col("text")).when(F.col("parts").isNull(), rebuilt(between)).otherwise(rebuilt(renamed))
    changed = changed.select("doc_id", text.alias("text"), (F.coalesce(F.col("n_new"), F.lit(0)) + F.coalesce(hits, F.lit(0))).alias("n_replaced"))
    return changed.union(own.where(~hint).select("doc_id", "text", F.lit(0).alias("n_replaced")))
