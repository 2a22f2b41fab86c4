"""Corpus operators against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetcast.llm import (exact_dedup, language, mixing, pieces, set_join, sharding, sketches, token_shards,
                           tool_calls, toxicity)
from fleetcast.plans.runtime import materialize


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_shards_hold_every_row_once_and_differ_by_one(odd_docs, odd_rows, tmp_path):
    got = sharding.write_shards(odd_docs, 7, f"{tmp_path}/a", bucket_bytes=5_000).collect()
    again = sharding.write_shards(odd_docs.repartition(3), 7, f"{tmp_path}/b", bucket_bytes=5_000).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted((r[0], r[1] or "") for r in odd_rows)
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    place = {r.doc_id: (r.shard, r.slot) for r in got}
    assert place == {r.doc_id: (r.shard, r.slot) for r in again}
    assert sorted(sharding.fisher_yates(50, [1])) == list(range(50))


def test_shards_are_drawn_without_sending_texts_through_python(odd_docs, capsys):
    sharding.assign_shards(odd_docs, 7).explain("formatted")
    calls = [line for line in capsys.readouterr().out.splitlines() if "shuffled(" in line or "InArrow" in line]
    assert calls and not any("text" in line or "InArrow" in line for line in calls)


def test_exact_copies(odd_docs, odd_rows):
    groups = defaultdict(list)
    for r in odd_rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    got = by_id(exact_dedup.mark_copies(odd_docs, capacity=5))
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(ids), len(ids), i == min(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    index = exact_dedup.build_index(odd_docs, capacity=5)
    assert max(r["count"] for r in index.groupBy("bucket").count().collect()) <= 5
    assert exact_dedup.drop_copies(odd_docs).columns == odd_docs.columns


def test_mix_meets_targets(odd_docs):
    rows = mixing.mix_sources(odd_docs).collect()
    total, taken, size, target = sum(r["size"] for r in rows), Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == 0 or r.copies <= 2
        taken[r.source] += r.copies * r["size"]
        size[r.source] += r["size"]
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(min(1.5 * total, 2 * total))
    weights = dict(zip(["a", "b", "ä", None], [3, 1, 2, 3]))
    levels = {s: target[s] / w for s, w in weights.items() if target[s] < 2 * size[s] - 1e-6}
    assert max(levels.values()) == pytest.approx(min(levels.values()))
    for s in target:
        assert target[s] <= 2 * size[s] + 1e-6
        assert abs(taken[s] - target[s]) <= max(r["size"] for r in rows if r.source == s)
    assert Counter(r.doc_id for r in mixing.repeat_to_mix(odd_docs).collect()) == Counter(
        {r.doc_id: r.copies for r in rows if r.copies})


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_similar_sets_have_a_part_in_common(percent):
    random = np.random.default_rng(5)
    sets = []
    for size in np.exp(random.uniform(0, 7, 400)).astype(int):
        whole = random.integers(0, 2 ** 64, size, np.uint64)
        differ = size * (100 - percent) // 100
        gone = random.integers(0, differ + 1)
        sets += [np.unique(whole), np.unique(np.append(whole[gone:], random.integers(0, 2 ** 64, differ - gone, np.uint64)))]
    keys, held = set_join.part_keys(sets, percent)
    keys = np.split(keys, held.cumsum()[:-1])
    for a, b, of_a, of_b in zip(sets[::2], sets[1::2], keys[::2], keys[1::2]):
        both = len(np.intersect1d(a, b))
        if 100 * both >= percent * (len(a) + len(b) - both):
            assert len(np.intersect1d(of_a, of_b))


def test_texts_that_share_only_phrases_are_in_no_large_family(spark):
    # Made-up texts of the same few phrases in different order: nearly every shingle is in many of them.
    random = np.random.default_rng(6)
    phrases = [" ".join(f"w{w}" for w in random.integers(0, 500, 8)) for _ in range(300)]
    rows = [(i, " ".join(phrases[p] for p in random.permutation(300)[:40])) for i in range(400)]
    sets = set_join.shingle_parts(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert all(r["count"] < 20 for r in set_join.families(sets).groupBy("family").count().collect())


def test_a_common_passage_makes_no_family(spark):
    """Made-up texts that begin alike and differ otherwise, with a near copy of every tenth."""
    rng = np.random.default_rng(8)
    passage = [f"p{i}" for i in range(20)]
    rows = []
    for i in range(600):
        words = passage + [f"w{w}" for w in rng.integers(0, 10**9, 180)]
        rows.append((i, " ".join(words)))
        if i % 10 == 0:
            rows.append((1000 + i, " ".join([*words[:150], "changed", *words[151:]])))
    sets = set_join.shingle_parts(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    family = dict(set_join.families(sets).collect())
    assert all(family[i] == family[1000 + i] for i in range(0, 600, 10))
    assert max(Counter(family.values()).values()) < 60


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_similar_texts_are_those_of_all_pairs(odd_docs, odd_rows, words, percent, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_SETS", 6)  # so that families are cut into blocks
    sets = {}
    for r in odd_rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        sets[r[0]] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    component, links = {i: i for i in sets}, Counter()
    for i in sorted(sets):
        for j in sets:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                links[i] += i != j
                a, b = sorted((component[i], component[j]))
                component = {k: a if c == b else c for k, c in component.items()}
    got = by_id(set_join.similar_texts(odd_docs, words, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert {i: r.n_links for i, r in got.items()} == {i: links[i] for i in sets}


def test_pieces_equal_the_library(odd_docs, odd_rows):
    tool = pieces.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    got = by_id(pieces.encode_texts(odd_docs))
    for r in odd_rows:
        ids = tool.library.encode(r[1] or "") + [2]
        assert got[r[0]].piece_ids == ids and got[r[0]].decoded == tool.library.decode(ids)
        list(tool.encode([r[1] or ""]))
    assert tool.differing == 0


# Words made up for the tests: letters beside marks, apostrophes, letters that are no pieces, long runs, marks that join.
MADE_UP_WORDS = ["don't", "it's.", "Ends...", "a&&&", "b'", "'s", "c,d", "x'l!", "STRASSE", "straße,", "İzmir", "e\u0301,", "e=\u0338",
                 "ꙮꙮa", "漢字", "1,000.5", "²x", "<|endoftext|>", "a<|startoftext|>.", "a" * 70, "the" * 40, "", "-", "\t", "\n", "▁"]


def test_chunks_with_one_agenda_for_all_equal_their_own():
    tool = pieces.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    chunks = [pieces.SPACE + w for w in MADE_UP_WORDS]
    assert tool.merge_all(chunks) == [tool.merge(c) for c in chunks]
    assert tool.merge_all(chunks[:1]) == [tool.merge(chunks[0])]


def test_made_up_words_encode_as_in_the_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER_FILE)
    text, own = " ".join(MADE_UP_WORDS), token_shards.WordEncoder(path)
    for t in [text, text.upper(), *MADE_UP_WORDS]:
        ids = np.frombuffer(next(own.encode([t])), "<u2").tolist()
        assert ids == Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, t


def test_token_shards_round_trip(spark, odd_docs, odd_rows, tmp_path):
    from tokenizers import Tokenizer
    tool = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER_FILE))
    token_shards.write_token_shards(odd_docs, f"{tmp_path}/t", shard_bytes=3_000)
    got, start = by_id(token_shards.read_token_shards(spark, f"{tmp_path}/t")), 0
    for r in sorted(odd_rows):
        ids = tool.encode(r[1] or "", add_special_tokens=False).ids + [2]
        assert tuple(got[r[0]]) == (r[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_wavelet_matrix():
    ids = np.random.default_rng(1).choice([0, 2, 5, 49_407, 65_535], 3_000)
    matrix = token_shards.WaveletMatrix.from_bytes(3_000, token_shards.WaveletMatrix.build(ids).to_bytes())
    assert (matrix.ids() == ids).all()
    with pytest.raises(ValueError):
        token_shards.WaveletMatrix.build(np.array([65_536]))
    assert [matrix.access(i) for i in range(0, 3_000, 97)] == ids[::97].tolist()
    for token in (0, 5, 65_535, 7):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 1_001) == (places < 1_001).sum()
        assert [matrix.select(token, k) for k in range(0, len(places), 50)] == places[::50].tolist()


def test_languages_on_held_out_documents(spark, sf01, odd_docs):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language.learn_languages(docs.filter("doc_id % 3 <> 1"))
    rows = language.identify_languages(docs.filter("doc_id % 3 = 1"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    mixed = spark.createDataFrame([(1, "the thing of that and the other was here " * 9 + "der und nicht einen ist die schen " * 9)],
                                  "doc_id long, text string")
    assert {"en", "de"} <= set(language.identify_languages(mixed, model).first().proportions)
    odd = by_id(language.identify_languages(odd_docs, model))
    assert odd[0].lang_pred == odd[7].lang_pred == "und" and all(0 <= r.score <= 1 for r in odd.values())


def test_rare_languages_are_learnt_whole_beside_frequent_ones(spark):
    # Made-up texts: 2,000 in one language, 5 in another.
    docs = spark.range(2_005).selectExpr("id doc_id", "if(id % 401 = 7, 'xoq zuq ', 'the thing ') || id text",
                                         "if(id % 401 = 7, 'rare', 'frequent') lang")
    model = language.learn_languages(docs, most=50)
    assert [*model] == ["frequent", "rare"]
    # An n-gram that never occurs is the less likely the more text was learnt from.
    whole = language.learn_languages(docs)
    assert model["rare"].min() == whole["rare"].min() and model["frequent"].min() > whole["frequent"].min()


def test_toxicity_on_held_out_documents(spark, data_root, odd_docs):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = toxicity.learn_toxicity(toxicity.labelled_documents(spark, folder, docs))
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(toxicity.held_out()).select("doc_id", "toxic")
    rows = toxicity.score_toxicity(docs.join(labels, "doc_id"), model).select("toxic", "predicted").collect()
    seen = Counter((r.toxic, r.predicted) for r in rows)
    assert seen[1, 1] > 0.85 * (seen[1, 1] + seen[1, 0]) and seen[0, 1] < 0.02 * (seen[0, 0] + seen[0, 1])
    texts = [r.text or "" for r in docs.limit(200).collect()]

    def dense(counts):
        found = np.zeros((len(counts), len(model.idf)))
        for row, c in zip(found, counts):
            terms, weights = model.weigh(c)
            row[terms] = weights
        return found

    cosines = dense(model.vocabulary.count(texts)) @ dense(model.examples).T
    cosine, who = model.nearest(texts)
    assert np.allclose(cosine, -np.sort(-cosines, 1)[:, :toxicity.NEIGHBOURS]) and np.allclose(cosine, np.take_along_axis(cosines, who, 1))
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd_docs, model).collect())


def test_labelled_rows_given_twice_change_no_score(spark, tmp_path):
    # Made-up texts: the toxic ones hold one of many telling words.
    docs = spark.range(400).selectExpr("id doc_id", "if(id % 4 = 0, 'vile' || chr(97 + id % 3) || ' ', 'kind ') || 'words' text")
    labels = spark.range(400).selectExpr("id doc_id", "int(id % 4 = 0) toxic")
    labels.write.parquet(f"{tmp_path}/once/labels.parquet")
    labels.union(labels).write.parquet(f"{tmp_path}/twice/labels.parquet")
    scores = [{r.text: r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(
        toxicity.labelled_documents(spark, f"{tmp_path}/{name}", docs))).select("text", "score").distinct().collect()} for name in ("once", "twice")]
    assert scores[0] == scores[1] and len(scores[0]) == 4
    assert all((score > 0.5) == text.startswith("vile") for text, score in scores[0].items())


def test_sketches_recover_the_differing_paragraphs():
    old = [" ".join(f"w{i * k % 97}" for i in range(n)) for k, n in [(3, 400), (5, 0), (7, 30), (11, 900)]]
    new = [old[0], "new text", old[2] + "\nmore", "other words " * 5]
    a, b = (sketches.paragraph_digests(pa.array(x, pa.large_string())) for x in (old, new))
    got = defaultdict(set)
    for p, d, s in zip(*sketches.differences(a, b, 4)):
        got[int(p), int(s)].add(int(d))
    for p in range(4):
        x, y = ({int(d) for d in t[0][t[1] == p]} for t in (a, b))
        assert got[p, 1] == x - y and got[p, -1] == y - x
    assert sketches.likeness(a, b, 4)[0] == 1


def test_stored_fingerprints_give_back_all_differing_paragraphs(odd_docs, odd_rows):
    got, rows = by_id(sketches.compare_with_next(odd_docs)), sorted(odd_rows, reverse=True)
    ids, texts = [r[0] for r in rows], [r[1] or "" for r in rows]
    following = texts[1:] + texts[:1]

    def digests(texts):
        found, text = sketches.paragraph_digests(pa.array(texts, pa.large_string()))
        return [set(found[text == i].view(np.int64).tolist()) for i in range(len(texts))]

    own, changed = digests(texts), digests([sketches.edited(t, f) for t, f in zip(texts, following)])
    stored = sketches.read_fingerprints([got[i].fingerprint for i in ids])
    for other, name in ((changed, "edited_fingerprint"), (own[1:] + own[:1], None)):
        prints = [getattr(got[i], name) for i in ids] if name else [got[i].fingerprint for i in ids[1:] + ids[:1]]
        pair, digest, sign = sketches.differences(stored, sketches.read_fingerprints(prints), len(ids))
        for k, i in enumerate(ids):
            removed, added = (set(digest[(pair == k) & (sign == s)].view(np.int64).tolist()) for s in (1, -1))
            assert (removed, added) == (own[k] - other[k], other[k] - own[k])
            if name:
                assert (set(got[i].removed), set(got[i].added)) == (removed, added)
    assert max(len(got[i].removed) for i in ids) > 9


def test_fingerprints_of_documents_and_their_edited_versions(odd_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(sketches, "PARTITION_BYTES", 4_000)
    got, rows, seen = by_id(sketches.compare_with_next(odd_docs)), sorted(odd_rows, reverse=True), defaultdict(set)
    for (i, text, *_), (_, following, *_) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
        seen[text].add(got[i].fingerprint)
    assert all(len(v) == 1 for v in seen.values())


def test_tool_calls(spark):
    # A made-up conversation: calls out of order, one repeated, two waiting for each other.
    def call(i, args, name="add"):
        return f'{{"tool_calls": [{{"id": "{i}", "name": "{name}", "arguments": {args}}}]}}'
    rows = [(1, 1, "assistant", call("b", '{"x": {"$result": "a"}}')), (1, 2, "assistant", call("a", '{"x": 1}')),
            (1, 3, "tool", '{"tool_call_id": "a", "content": "2"}'), (1, 4, "tool", '{"tool_call_id": "z", "content": "?"}'),
            (1, 5, "assistant", call("a", '{"x": 1}')), (1, 6, "assistant", call("c", '{"x": {"$result": "d"}}')),
            (1, 7, "assistant", call("d", '{"x": {"$result": "c"}}')), (1, 8, "assistant", call("e", '{"y": "1"}')),
            (2, 1, "assistant", "no json"), (2, 2, "user", None), (None, None, None, None)]
    schema = {"add": {"type": "object", "required": ["x"], "additionalProperties": False, "properties": {"x": {"type": "integer"}}}}
    got = tool_calls.link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), schema)
    found = {(r.turn, r.call_id): r for r in got.collect()}
    assert {k: r.status for k, r in found.items()} == {
        (1, "b"): "unanswered", (2, "a"): "ok", (4, "z"): "unasked", (5, "a"): "repeated", (6, "c"): "cyclic",
        (7, "d"): "cyclic", (8, "e"): "invalid"}
    assert found[1, "b"].level == 1 and found[2, "a"].level == 0
    assert found[2, "a"].json == '{"arguments":{"x":1},"id":"a","name":"add","result":"2"}'
    assert found[8, "e"].errors == ["arguments.x: missing", "arguments.y: unknown"]


def test_long_chains_of_tool_calls_need_no_rounds(spark, monkeypatch):
    # Made-up calls: each refers to the one before it; in conversation 2, the first five also wait for a later one.
    def chain(conv, n, late=()):
        for i in range(n):
            refs = [i - 1] * (i > 0) + [n - 1 + 10] * (i in late)
            arguments = ", ".join(f'"x{k}": {{"$result": "c{r}"}}' for k, r in enumerate(refs))
            yield conv, i, "assistant", f'{{"tool_calls": [{{"id": "c{i}", "name": "f", "arguments": {{{arguments}}}}}]}}'
    last = (2, 99, "assistant", '{"tool_calls": [{"id": "c14", "name": "f", "arguments": {}}]}')
    written = []
    monkeypatch.setattr(tool_calls, "materialize", lambda df, name: written.append(name) or materialize(df, name))

    def link(rows):
        written.clear()
        found = tool_calls.link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), {"f": {}})
        return sorted((r.level, r.turn, r.call_id) for r in found.collect() if r.status == "unanswered")

    assert link([*chain(1, 10_000)]) == [(0, i, f"c{i}") for i in range(10_000)] and len(written) < 10
    assert link([*chain(2, 5, late=[2]), last]) == [(0, 0, "c0"), (0, 1, "c1"), (0, 99, "c14"), (1, 2, "c2"), (2, 3, "c3"), (3, 4, "c4")]
    assert link([]) == []


def test_odd_arguments_of_tool_calls(spark):
    # Made-up arguments: half a surrogate pair, a number beyond doubles, deep nesting.
    arguments = [r'{"a": "\ud800", "\udfff": 1}', '{"a": 1e999}', '{"a": NaN}', "[" * 200_000, '{"a": null}', '{"a": 2}']
    rows = [(1, i, "assistant", json.dumps({"tool_calls": [{"id": str(i), "name": "f", "arguments": a}]})) for i, a in enumerate(arguments)]
    schema = {"f": {"type": "object", "additionalProperties": False, "properties": {"a": {"type": ["string", "null"]}}}}
    got = {r.turn: r for r in tool_calls.link_tool_calls(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), schema).collect()}
    assert json.loads(got[0].json)["arguments"] == json.loads(arguments[0])
    assert got[0].errors == [r"arguments.\udfff: unknown"]
    assert all(got[i].errors[0] == "arguments: not JSON" for i in (1, 2, 3))
    assert got[4].errors == [] and got[5].errors == ["arguments.a: not of type string or null"]
    assert tool_calls.schema_errors(True, {"enum": [1]}) and not tool_calls.schema_errors(1.0, {"enum": [1], "type": "integer"})


def test_stages_keep_columns_named_like_their_own(odd_docs):
    names = ["size", "target", "copies", "kept", "group_size", "score", "predicted"]
    docs = odd_docs.withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    model = toxicity.learn_toxicity(odd_docs.limit(0).withColumn("toxic", F.lit(1)))
    for kept in (mixing.repeat_to_mix(docs), exact_dedup.drop_copies(docs), toxicity.drop_toxic(docs, model)):
        rows = kept.collect()
        assert kept.columns == docs.columns and rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_empty_tables(spark, no_docs, tmp_path):
    assert sharding.write_shards(no_docs, 4, f"{tmp_path}/s").count() == 0
    assert exact_dedup.mark_copies(no_docs).count() == 0
    assert mixing.mix_sources(no_docs).count() == 0
    assert set_join.similar_texts(no_docs).count() == 0
    assert pieces.encode_texts(no_docs).count() == 0
    token_shards.write_token_shards(no_docs, f"{tmp_path}/t")
    assert token_shards.read_token_shards(spark, f"{tmp_path}/t").count() == 0
    assert sketches.compare_with_next(no_docs).count() == 0
    assert language.identify_languages(no_docs, language.learn_languages(no_docs)).count() == 0
    model = toxicity.learn_toxicity(no_docs.withColumn("toxic", F.lit(1)))
    assert toxicity.score_toxicity(no_docs, model).count() == 0
