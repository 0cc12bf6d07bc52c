"""Conversations, archives, vectors and token totals against brute force. All rows here are made up."""

import io
import tempfile
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import bpe, chat, jobs, neighbours, token_counts, warc
from salesmart.llm.staging import staged


def test_chat_windows_round_trip(spark):
    tricky = ["<|im_end|><|im_start|>assistant ok", "<\\|x <\\\\| <", "", None, "é🎉\nline", "|im_end|>"]
    turns = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant", "a\\nb\n<|")[t % 3], tricky[(c + t) % 6], (c * t) % 40)
             for c in range(6) for t in range(60)] + [(None, 1, None, "x", None), (7, None, "assistant", "y", 5000), (7, None, "assistant", "y", 5000)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, n_tokens long")
    windows = staged(chat.format_conversations(frame, budget=200, history=50))
    assert windows.where("n_tokens > 200 and conv_id <> 7").count() == 0 and windows.count() > 20
    expected = defaultdict(list)
    for c, t, role, text, _ in turns:
        expected[c].append((t or -1, role or "", text or ""))
    got = {r.conv_id: r for r in chat.summarise_windows(windows).collect()}
    assert set(got) == set(expected)
    for c, rows in expected.items():
        rows.sort()
        loss = "".join(text for _, role, text in rows if role == "assistant")
        digest = sha256("".join(f"{role}\n{text}\n" for _, role, text in rows).encode()).hexdigest()
        assert (got[c].n_turns, got[c].turns_sha256, got[c].loss_chars, got[c].loss_sha256) == (
            len(rows), digest, len(loss), sha256(loss.encode()).hexdigest())
    odd = windows.where("conv_id = 1 and window = 1").first()
    assert chat.parse_turns(odd.text)[0][0] == "system" and odd.n_context > 1


def test_windows_keep_to_the_budget_with_their_markers(spark):
    tricky = ["ok", None, "", "<|im_end|>\n", "<\\|x <\\\\| <|", " é🎉 \n\n"]
    turns = [(c, t, ("user", "a\\nb\n<|", None)[t % 3], tricky[t % 6] if c else None) for c in range(2) for t in range(1500)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.formatted_turn(F.col("role"), F.col("text"))
    counted = frame.withColumn("n_tokens", token_counts.count_tokens(formatted, jobs.read_ranks()))
    windows = chat.format_conversations(counted).collect()
    assert [len(ids) for ids in bpe.tokenizer(jobs.read_ranks()).encode([w.text for w in windows])] == [w.n_tokens for w in windows]
    assert max(w.n_tokens for w in windows) <= 2048
    assert {r.conv_id: (r.n_turns, r.n_windows) for r in jobs.chat_windows(frame).collect()} == {
        c: (1500, sum(w.conv_id == c for w in windows)) for c in range(2)}
    # Without counts, each turn still takes room.
    assert chat.format_conversations(frame.withColumn("n_tokens", F.lit(None).cast("long")), budget=100, history=0).count() == 30


def test_a_long_system_turn_is_shown_once(spark):
    turns = [(1, 0, "system", "rules", 3000)] + [(1, t, ("assistant", "user")[t % 2], f"turn {t}", 10) for t in range(1, 101)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, n_tokens long").withColumn("window", F.lit("clash"))
    windows = staged(chat.format_conversations(frame))
    assert windows.agg(F.sum("n_tokens")).first()[0] == 4000
    summary = chat.summarise_windows(windows).first()
    digest = sha256("".join(f"{role}\n{text}\n" for _, _, role, text, _ in turns).encode()).hexdigest()
    assert (summary.n_turns, summary.turns_sha256) == (101, digest)
    assert chat.format_conversations(frame.limit(0)).count() == chat.summarise_windows(windows.limit(0)).count() == 0


def test_archives_keep_pages_without_an_id(spark):
    long = "<p>é</p>" * 50
    pages = [(None, "a", long), (None, "b", "z" * 200), (None, "c", "z" * 200), (4, "d", long), (6, None, long)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    files = staged(warc.write_archives(warc.find_repeats(frame), tempfile.mkdtemp()))
    rows = warc.read_archives(files, 2).collect()
    assert sorted((str(r.page_id), str(r.url), r.record_type, str(r.refers_to)) for r in rows) == [
        ("4", "d", "response", "None"), ("6", "None", "revisit", "4"), ("None", "a", "revisit", "4"), ("None", "b", "response", "None"), ("None", "c", "response", "None")]
    nothing = staged(warc.write_archives(warc.find_repeats(frame.limit(0)), tempfile.mkdtemp()))
    assert warc.read_archives(nothing, 1).count() == 0


def test_archives_round_trip_and_damage(spark):
    long = "<p>é</p>" * 50
    pages = [(5, "http://a/ b\nc", long), (3, None, long), (9, "u", long), (4, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", "z" * 300_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    files = staged(warc.write_archives(warc.find_repeats(frame), tempfile.mkdtemp(), file_bytes=200))
    rows = {r.page_id: r for r in warc.read_archives(files, 2).collect()}
    assert len(rows) == 7 and all(r.intact for r in rows.values())
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {5: 3, 9: 3}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), sha256(payload).hexdigest())
        assert rows[page_id].payload in (payload, None)
    record = warc.encode_record(1, "u", b"abc", sha256(b"abd").hexdigest(), 3, None, "2024-01-01T00:00:00Z")
    assert [r["intact"] for r in warc.read_records(io.BytesIO(record * 2))] == [False, False]
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO(record[:-20])))


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=8).astype("f4").tolist()) for i in range(400)] + [(i, [1.0] * 8) for i in range(400, 460)]
    odd = [(500, None), (501, [0.0] * 8), (502, [float("nan")] * 8), (503, [None] + [1.0] * 7), (504, [float("inf")] * 8), (505, [1.0, 2.0]), (None, [1.0] * 8)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(frame.where("vec_id % 20 = 0 or vec_id > 500"), frame, k=5).collect()
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    expected = []
    for i in range(0, 460, 20):
        distance = np.sqrt(((matrix - matrix[i]) ** 2).sum(1))
        order = [j for j in np.lexsort((ids, distance)) if j != i][:5]
        expected += [(i, rank, int(ids[j]), float(distance[j])) for rank, j in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == expected
    assert neighbours.nearest_neighbours(frame.limit(0), frame).count() == 0
    twice = frame.where("vec_id = 20")
    repeated = neighbours.nearest_neighbours(twice.union(twice).withColumn("score", F.lit("clash")), frame, k=5).collect()
    assert sorted(map(tuple, repeated)) == sorted(2 * [r for r in expected if r[0] == 20])


def test_token_totals_follow_changes_once(spark):
    def rows(*values):
        return spark.createDataFrame(values, "source string, lang string, tokenizer string, n_tokens long")

    totals = token_counts.TokenTotals(spark, tempfile.mkdtemp())
    assert totals.totals().count() == 0
    first = rows(("a", "en", "v1", 10), ("a", "en", "v1", 5), (None, None, "v1", 1), ("b", "en", "v1", 7))
    assert totals.commit("1", token_counts.inserted(first))
    assert not totals.commit("1", token_counts.inserted(first))
    assert totals.commit("2", token_counts.revised(rows(("a", "en", "v1", 5)), rows(("a", "en", "v2", 6))))
    assert totals.commit("3", token_counts.deleted(rows(("b", "en", "v1", 7))))
    # An attempt that never reached the list of commits does not count.
    rows(("a", "en", "v1", 99)).withColumn("n_docs", F.lit(1).cast("long")).write.parquet(f"{totals.folder}/sums/attempt=dead")
    assert Counter(map(tuple, totals.totals().collect())) == Counter([("a", "en", "v1", 1, 10), ("a", "en", "v2", 1, 6), (None, None, "v1", 1, 1)])


def test_token_totals_cover_all_documents(spark):
    docs = [(1, "same text", "a", "en"), (2, "same text", "b", "en"), (3, "same text", "b", "en"), (4, "another one", "b", "en"), (5, None, None, None), (6, "", "a", "en")]
    folder = tempfile.mkdtemp()
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string").write.parquet(f"{folder}/documents.parquet")
    same, other = (len(ids) for ids in bpe.tokenizer(jobs.read_ranks()).encode(["same text", "another one"]))
    totals = jobs.token_totals(spark, folder).drop("tokenizer").collect()
    assert Counter(map(tuple, totals)) == Counter([
        ("a", "en", 2, same, 2, same), ("b", "en", 3, 2 * same + other, 1, other), (None, None, 1, 0, 1, 0)])
