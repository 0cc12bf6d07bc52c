"""Operators on document texts against brute force, round trips and held-out labels. All texts here are made up."""

import itertools
import os
import random
import re
import tracemalloc
from collections import defaultdict
from time import perf_counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from salesmart.llm import bpe, decontamination, pii, quality, sharding, simhash
from salesmart.llm.jobs import read_ranks

ODD = [(1, "same words here again and again"), (2, "same words here again and again"), (2, "same words here again and again"),
       (3, None), (4, ""), (5, " \n\t "), (None, "no id at all"), (6, "é🎉 " * 3000), (7, "a" * 20_000)]


def _docs(spark, rows):
    # A column of a clashing name, which operators ignore or replace.
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("x"))


def test_near_duplicates_match_all_pairs(spark, small):
    docs = small("documents").select("doc_id", "text").union(_docs(spark, [(-9, None), (-8, ""), (-7, "one")]).select("doc_id", "text"))
    rows = simhash.near_duplicates(docs).collect()
    prints = np.array([r.fingerprint for r in rows]).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    labels = np.array([r.doc_id for r in rows])
    while True:
        lower = np.array([labels[row].min() for row in near])
        if (lower == labels).all():
            break
        labels = lower
    assert [r.component_id for r in rows] == labels.tolist()


def test_dense_group_of_fingerprints_is_one_class(spark):
    rng = np.random.default_rng(3)
    prints = {0}
    while len(prints) < 3000:  # each differs from zero in up to two bits of the lowest 40, or is far away
        prints.add(int(sum({1 << int(b) for b in rng.integers(0, 40, 2)})) if len(prints) < 700 else int(rng.integers(1 << 62)))
    classes = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4).collect()
    assert len(classes) == 3000
    assert len({r.link_class for r in classes if bin(r.fingerprint).count("1") <= 2 and r.fingerprint < 1 << 40}) == 1


def test_near_duplicates_of_odd_rows_and_empty_tables(spark):
    docs = _docs(spark, ODD)
    groups = simhash.near_duplicates(docs)
    assert groups.count() == len(ODD)
    assert {r.component_id for r in groups.where("fingerprint = 0").collect()} == {3}
    kept = simhash.keep_one_per_group(docs, groups)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 6, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_a_document_stays_although_its_id_stands_on_a_copy(spark):
    copied, unique = "one text that two documents share word for word", "quite another one that nobody else has written down so far"
    docs = _docs(spark, [(3, copied), (5, copied), (5, unique), (None, copied), (7, unique + " yet"), (7, None)])
    kept = simhash.keep_one_per_group(docs, simhash.near_duplicates(docs, max_bits=0)).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(3, copied), (5, unique), (7, ""), (7, unique + " yet")]
    items = spark.createDataFrame([("q", "two documents share word")], "item_id string, text string")
    clean = decontamination.drop_contaminated(docs, decontamination.find_benchmark_passages(docs, items, window=4))
    assert clean.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in clean.collect()) == [(5, unique), (7, ""), (7, unique + " yet")]


def test_long_copied_passage_takes_time_in_proportion(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    items = spark.createDataFrame([("q", item)], "item_id string, text string")
    docs = _docs(spark, [(1, f"{item} " * 8000 + "end"), (2, "alpha beta gamma delta epsilon zeta eta theta iota")])
    start = perf_counter()
    rows = {r.doc_id: r for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert (rows[1].n_words, rows[1].n_hit, rows[1].item_ids, rows[2].n_hit) == (96_001, 96_000, ["q"], 0)
    assert perf_counter() - start < 60


def test_benchmark_passages_match_brute_force(spark, small):
    items = [(1, "A b c d e f g h i j k"), (2, "short one"), (3, "b c d e f g h i j k"), (4, None), (5, "!!"), (5, "word")]
    docs = [(1, "x a B c, d e f g h i j k y"), (2, "a short one, short-one"), (3, None), (4, ""), (4, "b c d e f g h i j"), (5, "word word wörd"), (None, "word")]
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[i : i + n])].add(str(item))
    expected = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        expected.append((doc or 0, len(w), len(hit), sorted(found), bool(hit)))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_benchmark_passages(_docs(spark, docs), bench).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got) == sorted(expected)
    nothing = decontamination.find_benchmark_passages(_docs(spark, docs), bench.limit(0))
    assert nothing.count() == len(docs) and nothing.where("contaminated").count() == 0


def test_quality_tells_held_out_labels_apart(spark, small):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = small("documents"), small("labels")
    model = quality.fit_quality_model(docs, labels.where(~held_out))
    rows = docs.join(labels.where(held_out), "doc_id").select("quality", quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.3) == r.quality for r in rows]) > 0.9
    scores = [r.s for r in _docs(spark, ODD).select(quality.quality_score(F.col("text"), model).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert quality.fit_quality_model(docs, labels.limit(0)).shares == (0.5, 0.5)
    assert quality.fit_quality_model(docs, labels.where("quality = 1")).score(np.zeros((1, 10))).tolist() == [1.0]


def test_personal_data_spans(spark):
    texts = ["Mail bob@x.org or a@b.c_d@e.f", "é🎉 +1 (555) 555-1234", "256.1.1.1 and 10.0.0.255", "4111 1111 1111 1111 and 4111111111111112",
             "GB82 WEST 1234 5698 7654 32", "call 555-123-4567", "see 555-123-4567", None, "", "1.2.3.4 " * 1000]
    rows = pii.find_personal_data(_docs(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    found = [[(s.kind, (r.text or "")[s.start : s.end]) for s in r.pii_spans] for r in rows]
    assert found[:9] == [
        [("email", "bob@x.org"), ("email", "a@b.c"), ("email", "_d@e.f")], [("phone", "+1 (555) 555-1234")], [("ip", "10.0.0.255")],
        [("card", "4111 1111 1111 1111")], [("iban", "GB82 WEST 1234 5698 7654 32")], [("local_phone", "555-123-4567")], [], [], [],
    ]
    assert found[9] == [("ip", "1.2.3.4")] * 1000
    masked = pii.mask_personal_data(_docs(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [r.text for r in masked][:3] + [masked[7].text] == ["Mail <EMAIL> or <EMAIL><EMAIL>", "é🎉 <PHONE>", "256.1.1.1 and <IP>", None]


# The four basic kinds by their definition, with the check that a match must pass.
BASIC = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(d[::-1])) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
}


def test_basic_personal_data_matches_its_definition(spark, small):
    def defined(text):
        found = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, holds)) in enumerate(BASIC.items())
                 for m in re.finditer(pattern, text) if holds(m[0], re.sub("[^0-9]", "", m[0]))]
        return [(kind, start, end) for start, _, end, kind in sorted(found)]

    rng = random.Random(8)
    made_up = ["".join(rng.choices(["4111111111111111", "10.0.0.7", "a@b.co", "+1 555", "-", " ", ".", "7", "(", "é", "@"], k=30)) for _ in range(300)]
    docs = small("documents").select("doc_id", "text").union(spark.createDataFrame(list(enumerate(made_up, 10**6)), "doc_id long, text string"))
    for r in pii.find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in r.pii_spans if s.kind in BASIC] == defined(r.text or ""), r.doc_id


def test_many_matches_take_time_in_proportion(spark):
    def seconds(n, job):
        docs = _docs(spark, [(1, " ".join(f"10.0.{i % 250}.7 to" for i in range(n)))])
        start = perf_counter()
        return job(docs).first(), perf_counter() - start

    for job in (pii.find_personal_data, pii.mask_personal_data):
        seconds(10, job)
        _, few = seconds(5000, job)
        row, many = seconds(50_000, job)
        assert many < 12 * few
        assert row.text == " ".join(["<IP> to"] * 50_000) if job is pii.mask_personal_data else len(row.pii_spans) == 50_000


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers in made-up sentences.
    british, german = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    texts = {
        f"{british} Please pay": [british], f"{german} Thanks": [german], f"{german} BIC COBADEFFXXX": [german], f"Pay {german} 5 days": [german],
        f"{british} {german} NO93 8601 1117 947 A": [british, german, "NO93 8601 1117 947"], f"Room ES12 {british} 7": [british],
        f"{german}1 and {german[:-1]} 1 and GB82 WEST 1234 5698 7654 33 OK": [],
    }
    docs = _docs(spark, list(enumerate(texts)))
    rows = pii.find_personal_data(docs).orderBy("doc_id").collect()
    assert [[r.text[s.start : s.end] for s in r.pii_spans if s.kind == "iban"] for r in rows] == list(texts.values())
    assert pii.mask_personal_data(docs).orderBy("doc_id").first().text == "<IBAN> Please pay"


def test_context_reaches_across_earlier_matches(spark):
    # Made-up numbers. The word counts up to 40 characters before a number, whatever stands between them.
    texts = ["call 555-123-4567 or 555-987-6543", "é🎉 call 555-123-4567, 555-987-6543, 555-987-6544, 555-987-6545",
             "call" + "." * 36 + " 555-123-4567", "call" + "." * 35 + " 555-123-4567", "call 555-123-4567" + "." * 40 + " 555-987-6543"]
    rows = pii.find_personal_data(_docs(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    near = [[m.start() for m in re.finditer(r"555-\d{3}-\d{4}", t) if re.search("call", t[max(0, m.start() - 40) : m.start()])] for t in texts]
    assert [[s.start for s in r.pii_spans] for r in rows] == near and list(map(len, near)) == [2, 3, 0, 1, 1]
    assert pii.mask_personal_data(_docs(spark, [(1, texts[0])])).first().text == "call <LOCAL_PHONE> or <LOCAL_PHONE>"


def test_shards_have_equal_bytes_and_gapless_slots(spark, small):
    copies = spark.range(3000).select((-F.col("id") - 1).alias("doc_id"), F.lit("the same text " * 30).alias("text"))
    docs = small("documents").select("doc_id", "text").union(copies).union(_docs(spark, ODD).select("doc_id", "text"))
    rows = sharding.shard_by_bytes(docs, 4).collect()
    assert len(rows) == docs.count()
    size, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 1
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(size) == {0, 1, 2, 3} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 0.05 * sum(size.values()) / 4
    assert sharding.shard_by_bytes(docs.limit(0), 4).count() == 0


def test_bpe_equals_tiktoken_and_decodes(spark, small):
    ranks = read_ranks(os.environ["TOKENIZER_DIR"])
    tokens = bpe.tokenizer(ranks)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=tokens.ranks, special_tokens={})
    docs = small("documents").select("doc_id", "text").union(_docs(spark, ODD).select("doc_id", "text"))
    rows = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.token_ids == known.encode_ordinary(r.text or "") and r.decoded == (r.text or "").encode()


def test_bpe_of_a_very_long_text_of_new_words_takes_bounded_memory():
    tokens = bpe.tokenizer(read_ranks())
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=tokens.ranks, special_tokens={})
    chance = random.Random(2)
    text = " ".join("".join(chance.choices("abcdefghijklmnopqrstuvwxyzé", k=9)) for _ in range(300_000))
    list(tokens.encode(["warm"]))
    tracemalloc.start()
    first, long, last = tokens.encode(["one", text, "two"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert long.tolist() == known.encode_ordinary(text) and [first.tolist(), last.tolist()] == [known.encode_ordinary(t) for t in ("one", "two")]
    assert peak < 300e6


def test_bpe_merges_by_rank_whatever_the_order_of_the_vocabulary():
    """Ranks in random order, so that a merge can make a pair that goes before others already waiting."""
    chance = random.Random(5)
    for _ in range(40):
        tokens = ["".join(t) for n in (2, 3, 4) for t in itertools.product("abc", repeat=n)]
        chosen = chance.sample(tokens, 50)
        ranks = {t: i for i, t in enumerate([bytes([i]) for i in range(256)] + [t.encode() for t in chosen])}
        known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        texts = ["".join(chance.choices("abc ", (5, 5, 5, 1), k=chance.randrange(80))) for _ in range(50)]
        found = bpe.BytePairTokenizer(ranks).encode(texts)
        assert [ids.tolist() for ids in found] == [known.encode_ordinary(text) for text in texts]
