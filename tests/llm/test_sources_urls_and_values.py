"""Mixing, URL rules, surrogates and the classifier; addresses, names and numbers here are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from ipaddress import ip_address

import pytest
from pyspark.sql import functions as F

from cartera.llm import quality_classifier, source_mix, surrogates, url_filter


def test_mix_meets_its_targets(corpus):
    rows = source_mix.mix_sources(corpus, block_words=8).collect()
    assert rows == source_mix.mix_sources(corpus.repartition(5), block_words=8).collect() or Counter(rows) == Counter(source_mix.mix_sources(corpus.repartition(5), block_words=8).collect())
    taken, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        sizes[r.source] += r.size
        targets[r.source] = r.target
    total = sum(sizes.values())
    weights = {"a": 1, "b": 2, "c": 3, None: 1}
    for source, target in targets.items():
        assert abs(target - total * weights[source] / 7) < 1e-6 or target == 3 * sizes[source]
        assert abs(taken[source] - target) <= 8


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 20), (None, 500)], "source string, source_size long")
    found = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    rest = 1530 - 60
    assert found["c"] == 60 and found["a"] == 30
    assert abs(found["b"] - (rest - 30) * 2 / 3) < 1e-6 and abs(found[None] - (rest - 30) / 3) < 1e-6


def test_shard_quotas_add_up(spark):
    quotas = source_mix.block_quotas(spark.createDataFrame([("a", 1000.0), ("b", 333.0)], "source string, target double"), 10)
    whole = {r.source: r.blocks for r in quotas.collect()}
    shards = source_mix.shard_quotas(quotas, 7, 10).collect()
    assert {s: sum(r.blocks for r in shards if r.source == s) for s in whole} == whole == {"a": 100, "b": 33}
    assert {r.blocks for r in shards if r.source == "a"} == {14, 15}


def test_small_sources_meet_their_targets_too(spark):
    rows = [(1, "a b c", "few"), (2, "d e f", "few"), (3, "w " * 5000, "many"), (4, "v " * 70, "some"), (5, "u", "one")]
    taken = {}
    for r in source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        words, target = taken.get(r.source, (0, 0))
        taken[r.source] = (words + r.taken, r.target)
    assert taken["few"] == (18, 18.0) and all(abs(words - target) <= 1 for words, target in taken.values())


def test_sources_give_whole_blocks(spark):
    rows = [(i, "w " * 1000, "ab"[i % 2]) for i in range(20)]
    taken = Counter()
    for r in source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=50).collect():
        taken[r.source] += r.taken
    assert taken == {"a": 133 * 50, "b": 267 * 50}  # targets: 6666.7 and 13333.3


def test_mixed_documents_hold_the_words_taken(corpus):
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    taken = {r.doc_id: r.taken for r in source_mix.mix_sources(corpus).collect() if r.taken}
    held = Counter()
    for r in source_mix.mixed_documents(corpus).collect():
        held[r.doc_id] += words(r.text)
    assert dict(held) == taken


def test_url_rules_and_list(spark):
    urls = {
        1: ("HTTP://WWW.Foo.NET/a?b", "www.foo.net", "/a", "net/", "block"),
        2: ("http://sub.example.net/en/x", "sub.example.net", "/en/x", "example.net/en/", "allow"),
        3: ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        4: ("http://a.example.com/de/1#x", "a.example.com", "/de/1", "example.com/de/", "block"),
        5: ("https://m.bad.com/page.html?utm=1", "m.bad.com", "/page.html", None, "block"),
        6: ("http://foo.net", "foo.net", "", None, "allow"),
        7: ("no address", "", "", None, "allow"),
        8: (None, "", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string")
    listed = spark.createDataFrame([("http://www.bad.com/page/",), ("http://www.bad.com/page/",), (None,)], "url string")
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).collect()} == {i: u[1:] for i, u in urls.items()}


def test_a_listed_query_blocks_only_its_page(spark):
    urls = ["http://site.com/watch?v=1&t=2", "http://m.site.com/watch/?utm_source=x&t=2&v=1#top", "http://site.com/watch?v=2&t=2", "http://site.com/watch", "http://site.com/watch?v=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://www.site.com/watch?t=2&v=1",)], "url string")
    assert {r.page_id for r in url_filter.judge_urls(pages, listed).collect() if r.listed} == {0, 1}


def test_filter_passes_everything_listed(spark):
    addresses = spark.range(20_000).select(F.concat(F.lit("host/"), F.col("id")).alias("url"))
    pages = addresses.select(F.monotonically_increasing_id().alias("page_id"), F.concat(F.lit("http://"), "url").alias("url"))
    found = url_filter.judge_urls(pages, pages.where("page_id % 2 = 0").select("url"))
    assert found.where("listed <> (page_id % 2 = 0)").isEmpty() and found.count() == 20_000


@pytest.mark.parametrize("sent_blocks", [0, url_filter.SENT_BLOCKS])
def test_listed_pages_by_brute_force(spark, sent_blocks):
    rng = random.Random(4)
    made = lambda: f"http{rng.choice(['', 's'])}://{rng.choice(['', 'www.', 'm.'])}h{rng.randrange(40)}.info/p{rng.randrange(60)}{rng.choice(['', '/', '.html'])}{rng.choice(['', '?utm_id=7', '#x'])}"
    plain = lambda url: re.sub(r"^https?://(www\.|m\.)?|(/|\.html)?([?#].*)?$", "", url)
    urls, listed = [made() for _ in range(6000)], [made() for _ in range(500)]
    blocked = {plain(url) for url in listed}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    # Small partitions stay apart, so that it shows where the pages go.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        judged = url_filter.judge_urls(pages, spark.createDataFrame([(url,) for url in listed], "url string"), sent_blocks=sent_blocks)
        found = judged.withColumn("part", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == len(urls) and {r.page_id for r in found if r.listed} == {i for i, url in enumerate(urls) if plain(url) in blocked}
    assert max(Counter(r.part for r in found).values()) < len(urls) / 2


def test_surrogates_keep_kind_and_identity(spark):
    text = "Write to Mr John Smith, Mrs Anna Smith or г-н Иван Петров: ann.b@mail.org, +1 (017) 555-7713, 10.1.2.3, 4111111111111111, token 04dbebab91ab85687d33eeaaf9ac699e1188f962. Mr Smith, in 1999, paid 12.50."
    docs = spark.createDataFrame([(1, text), (2, "Again ann.b@mail.org and 10.1.2.3"), (3, "Nothing to hide in 2024.")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in surrogates.with_surrogates(docs, "key").collect()}
    shape = re.fullmatch(
        r"Write to Mr (\w+n) (\w+r), Mrs (\w+na) (\w+r) or г-н ([А-я]+) ([А-я]+): (\w{3}\.\w@\w{4}\.example), \+1 (\(\d{3}\) \d{3}-\d{4}), (\d+\.\d+\.\d+\.\d+), (\d{16}), token ([0-9a-f]{40})\. Mr (\w+), in 1999, paid 12\.50\.", found[1]
    )
    assert shape and shape[2] == shape[4] == shape[12]
    assert not set(shape.groups()) & {"John", "Smith", "Anna", "Иван", "Петров", "10.1.2.3", "4111111111111111"}
    assert found[2] == f"Again {shape[7]} and {shape[9]}" and found[3] == "Nothing to hide in 2024."


def test_spellings_of_one_value_share_a_surrogate(spark):
    texts = [
        "ann.b@mail.org", "Ann.B@mail.org", "ANN.B@MAIL.ORG", "+1 (212) 555-0142", "212-555-0142", "212.555.0142", "1-212-555-0142", "+49 30 1234567", "+49 (0)30 1234567",
        "4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111", "DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "1700000000000", "4111111111111112",
    ]
    found = surrogates.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()
    new = [r.text for r in sorted(found)]
    shape = lambda text: re.sub("[0-9]", "9", text)
    digits = lambda text: re.sub("[^0-9]", "", text)
    assert new[0] == new[1].lower() == new[2].lower() and new[0].islower() and new[2].isupper() and new[1][0].isupper() and new[1][4].isupper()
    assert [shape(t) for t in new[3:12]] == [shape(t) for t in texts[3:12]]
    assert len({digits(t)[-10:] for t in new[3:7]}) == 1 and new[3].startswith("+1 (") and new[6].startswith("1-")
    assert new[7].startswith("+49 ") and new[8] == new[7].replace("+49 ", "+49 (0)")
    assert len({digits(t) for t in new[9:12]}) == 1 and new[12].replace(" ", "") == new[13]
    number = [int(c) for c in reversed(new[10])]
    assert (sum(number[::2]) + sum(sum(divmod(2 * n, 10)) for n in number[1::2])) % 10 == 0
    # Neither a time stamp nor a number with a wrong check digit is a card.
    assert new[14:] == texts[14:] and not set(new[:14]) & set(texts) and [r.n_replaced for r in sorted(found)] == [1] * 14 + [0] * 2


def test_surrogates_stay_distinct(spark):
    values = spark.range(100, 900).select(F.lit("social").alias("kind"), F.concat(F.lit("1-"), F.col("id").cast("string")).alias("value"))
    table = surrogates.surrogate_table(values, "key").collect()
    assert len(table) == len({r.surrogate for r in table}) == 800
    assert not {r.surrogate for r in table} & {r.value for r in table}


def test_phone_numbers_of_many_forms_are_replaced(spark):
    phones = (
        "212-555-0142", "555.123.4567", "212 555 0142", "1-212-555-0142", "(212) 555-0142", "+1 (555) 555-1234", "030 1234567", "0171/1234567", "020 7946 0958", "044 668 18 00", "089 12 34 56",
        "06 12 34 56 78", "06.12.34.56.78", "612 34 56 78", "+33 6 12 34 56 78", "+44 (0)20 7946 0958", "+49 30 1234567", "8 (495) 123-45-67", "8 495 123-45-67",
    )
    others = (
        "2024-05-06", "01.02.2024", "01.02.2024 10:30", "05/06/2024", "2024-05-06 10:30:00", "01-02-2024", "06 05 2024", "1.2.3", "10.15.7", "2.10.0-12", "3.141592653", "0.1234567", "12.50", "1,234,567.89",
        "1 234 567", "100 200 300", "12 345 678.90", "1.234.567,89", "1999-2004", "10:30-12:45", "978-3-16-148410-0", "555.123.4567.8",
    )
    rows = [(i, f"See {v}, or {v}.") for i, v in enumerate(phones + others)]
    found = {r.doc_id: r.text for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    shape = lambda text: re.sub("[0-9]", "9", text)
    assert [v for i, v in enumerate(phones) if v in found[i] or shape(found[i]) != shape(rows[i][1])] == []
    assert [found[i] for i, text in rows[len(phones) :] if found[i] != text] == []


def test_names_are_replaced_in_the_whole_document(spark):
    texts = {
        1: "Mr John Smith came. Smith said that John left; SMITH's car and J. Smith stayed. The Smithsonian too.",
        2: "Mr. J. Smith met Dr Anna Weber and Mr John Paul Smith. Anna-Lena saw Webers Haus.",
        3: "Herr K. Das Haus. Prof. Dr. Ludwig van Kampen rief an. Das war Kampen.",
        4: "Smith without a title, and a Weber.",
    }
    rows = surrogates.with_surrogates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "key").collect()
    found = {r.doc_id: r.text for r in rows}
    one = re.fullmatch(r"Mr (\w+n) (\w+r) came\. (\w+) said that (\w+) left; (\w+)'s car and (\w)\. (\w+) stayed\. The Smithsonian too\.", found[1])
    assert one and one[2] == one[3] == one[7] == one[5].capitalize() and one[5].isupper() and one[1] == one[4] and one[1][0] == one[6]
    two = re.fullmatch(r"Mr\. (\w)\. (\w+) met Dr (\w+) (\w+) and Mr (\w+) (\w+) (\w+)\. (\w+)-Lena saw (\w+)s Haus\.", found[2])
    assert two and two[2] == two[7] == one[2] and two[5] == one[1] and two[1] == one[6] and two[8] == two[3] and two[9] == two[4]
    three = re.fullmatch(r"Herr K\. Das Haus\. Prof\. Dr\. (\w+) van (\w+) rief an\. Das war (\w+)\.", found[3])
    assert three and three[2] == three[3]
    assert not re.search("John|Paul|Smith\\b|SMITH|Anna|Weber|Ludwig|Kampen", found[1] + found[2] + found[3])
    assert found[4] == texts[4] and {r.doc_id: r.n_replaced for r in rows} == {1: 6, 2: 8, 3: 3, 4: 0}


def test_long_runs_of_capitals_are_read(spark):
    texts = ["Mr " + "Bob " * 50_000, "Mr " + "A. " * 50_000 + "Bob", "Dr. " * 50_000 + "Bob", "Mr " + "B" * 200_000]
    found = surrogates.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()
    assert {r.doc_id: r.n_replaced for r in found} == {0: 50_000, 1: 0, 2: 1, 3: 1}


def test_many_values_of_a_short_form_get_surrogates(spark):
    letter = lambda n: F.char(F.lit(97) + F.pmod(n.cast("int"), F.lit(26)))
    n = F.col("id")
    addresses = spark.range(1_000).select(F.lit("email").alias("kind"), F.concat(letter(n), F.lit("@"), letter(n / 26), F.lit("."), letter(n / 676), F.lit("om")).alias("value"))
    numbers = spark.range(100).select(F.lit("social").alias("kind"), F.format_string("%02d", "id").alias("value"))
    table = surrogates.surrogate_table(addresses.union(numbers), "key").collect()
    assert len({r.value for r in table}) == len({r.surrogate for r in table}) == len(table) == 1_100
    assert not {r.surrogate for r in table} & {r.value for r in table}
    assert all(re.fullmatch(r"[a-z]+@[a-z]\.example|\d{3,}", r.surrogate) for r in table)


def test_late_attempts_give_network_addresses_too(spark):
    tried = spark.range(40).select(surrogates.surrogate(F.lit("address"), F.lit("10.1.2.3"), F.col("id").cast("int"), "key").alias("s"))
    found = {str(ip_address(r.s)) for r in tried.collect()}
    assert len(found) == 40 and any(":" in s for s in found) and any("." in s for s in found)


def test_classifier_on_held_out_documents(spark):
    good = [" ".join(f"w{(i * 7 + k * k) % 97}" for k in range(80)) for i in range(120)]
    bad = ["same same same " * 30, "### $$$ " * 40]
    rows = [(i, good[i] if i % 4 else bad[i % 8 // 4], "en", f"s{i % 5}") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = docs.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    found = quality_classifier.classify_quality(docs, labels).where("doc_id >= 60").collect()
    assert sum(r.kept == (r.doc_id % 4 != 0) for r in found) >= 58


def _posteriors(rows):
    """Shares by place in plain Python: the formulas of the levels written out for (source, lang)."""

    def weight(groups):
        found = possible = 0.0
        for children in groups:
            n, s = sum(len(c) for c in children), sum(map(sum, children))
            mean, free = s / n, len(children) - 1
            chance = mean * (1 - mean)
            found += sum(len(c) * (sum(c) / len(c) - mean) ** 2 for c in children) - chance * free
            possible += chance * (n - sum(len(c) ** 2 for c in children) / n - free)
        alike = min(max(found / possible if possible > 0 else 0.0, 1e-6), 1.0)
        return max((1 - alike) / alike, 1.0)

    sources, langs = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for source, lang, good in rows:
        sources[source].append(good)
        langs[source][lang].append(good)
    overall = sum(r[2] for r in rows) / len(rows)
    k1, k2 = weight([list(sources.values())]), weight([list(by.values()) for by in langs.values()])
    out = {}
    for source, by in langs.items():
        above = (sum(sources[source]) + k1 * overall) / (len(sources[source]) + k1)
        out |= {(source, lang): (sum(own) + k2 * above) / (len(own) + k2) for lang, own in by.items()}
    return out


def _usual(spark, rows):
    scored = spark.createDataFrame(rows, "source string, lang string, good double")
    sums = quality_classifier.place_sums(scored)
    overall = sum(r[2] for r in rows) / len(rows)
    share = quality_classifier.posterior(quality_classifier.prior_weights(sums), overall)
    return {(r.place.source, r.place.lang): r.usual for r in sums.select("place", share.alias("usual")).collect()}


def test_posteriors_by_place(spark):
    rows = [(s, lang, ((i * 7 + len(lang or "")) % 10 < level) * 0.9 + 0.05) for s, level in (("a", 9), ("b", 3), (None, 5)) for lang, n in (("en", 60), ("de", 9), (None, 1)) for i in range(n)]
    expected = _posteriors(rows)
    found = _usual(spark, rows)
    assert found.keys() == expected.keys() and all(abs(found[p] - expected[p]) < 1e-9 for p in found)


def test_sparse_places_lean_on_the_level_above(spark):
    host = [("good", f"path{p}", float(i % 10 > 0)) for p in range(12) for i in range(40)]
    other = [("bad", f"path{p}", float(i % 10 == 0)) for p in range(12) for i in range(40)]
    usual = _usual(spark, [*host, *other, ("good", "new", 0.0), ("new", "new", 0.0)])
    assert usual["good", "new"] > 0.85 and usual["bad", "path1"] < 0.15
    assert usual["bad", "path1"] < usual["new", "new"] < usual["good", "new"]


def test_a_document_is_no_evidence_for_itself(spark):
    good = [" ".join(f"w{(i * 7 + k * k) % 97}" for k in range(80)) for i in range(60)]
    rows = [(i, good[i] if i % 2 else "### $$$ " * 40, "en", "s") for i in range(60)] + [(100, "### $$$ " * 40, "en", "alone"), (101, good[1], "en", "alone too")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = docs.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    usual = {r.doc_id: r.usual for r in quality_classifier.classify_quality(docs, labels).collect()}
    assert abs(usual[100] - usual[101]) < 1e-9
