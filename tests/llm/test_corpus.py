"""Text corpus operators against brute-force versions, exact round trips and odd rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from ledgerline.llm import chat, decontamination, packing, page_language, page_text, quality_rules, rans, repeats
from ledgerline.llm import rule_ensemble, simhash, suffixes, templates, token_files
from ledgerline.llm.dom import read_page
from ledgerline.llm.jobs import vocabulary_file
from ledgerline.llm.storage import new_work_folder
from ledgerline.llm.tokens import KnownWords

WORDS = [f"w{i}x" for i in range(400)]


def _texts(seed: int = 1) -> list[tuple[int, str | None]]:
    """Made-up documents with copies, shared passages, odd white space, and empty and missing texts."""
    draw = random.Random(seed)
    passage = " ".join(draw.choice(WORDS) for _ in range(60))
    rows: list[tuple[int, str | None]] = [(1, None), (2, ""), (3, " \n\t "), (4, "a"), (5, "é" * 300), (6, "ab" * 400)]
    for i in range(10, 40):
        own = " ".join(draw.choice(WORDS) for _ in range(draw.randint(5, 300)))
        rows.append((i, own + (f"\n{passage} " if i % 3 == 0 else "") + own[:50] + "   x"))
    return rows + [(50, rows[8][1]), (51, rows[9][1] + " more")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 0, "y") for i, t in _texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, fp string, size long, start string").repartition(3)


def test_coded_segments_round_trip():
    draw = np.random.default_rng(0)
    for n in (0, 1, 63, 65, 65_537, 200_000):
        ids = (draw.zipf(1.2, n) % 50_257).astype("<u4")
        coded = rans.encode(ids)
        assert np.array_equal(rans.decode(coded), ids)
    size = -(-len(ids) // (4 * rans.LANES)) * rans.LANES
    assert np.array_equal(rans.decode(coded, 1, 2), ids[size : 2 * size])
    damaged = bytearray(coded)
    damaged[-5] ^= 1
    with pytest.raises(ValueError):
        rans.decode(bytes(damaged))


def test_token_files_and_packing_keep_every_id(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_file())
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in _texts()}
    path = new_work_folder(spark, "tokens")
    token_files.write_token_files(docs, path, vocabulary_file(), segment_tokens=500)
    start = 0
    for r in sorted(token_files.read_token_files(spark, path).collect()):
        ids = np.array(expected[r.doc_id] + [0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    packed = packing.pack_documents(docs, vocabulary_file(), capacity=64, group_pieces=40).collect()
    filled: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        ids = np.array(expected[r.doc_id] + [2], "<u4")[r.start : r.start + r.length]
        assert r.offset == filled.get(r.sequence_id, 0) and r.ids_crc32 == zlib.crc32(ids.tobytes())
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64 and sum(filled.values()) == sum(len(x) + 1 for x in expected.values())


def test_packing_gets_long_texts_in_small_batches(spark, monkeypatch):
    texts = spark.range(40, numPartitions=1).selectExpr("id AS doc_id", "repeat('ab ', 10000) AS text")
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, seen = spark.conf.get(name), []

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    def recorded(pieces):
        seen.extend(r.size for r in texts.mapInArrow(sizes, "size long").collect())
        return cut(pieces)

    cut = packing.cut_lineage
    monkeypatch.setattr(packing, "cut_lineage", recorded)
    monkeypatch.setattr(packing, "SLICE_BYTES", 100_000)
    few = packing.pack_documents(texts, vocabulary_file(), remembered_bytes=1000).collect()
    assert len(seen) > 5 and max(seen) < 200_000 and spark.conf.get(name) == before
    monkeypatch.undo()
    assert sorted(few) == sorted(packing.pack_documents(texts, vocabulary_file()).collect())


def test_suffix_arrays_match_sorting():
    draw = np.random.default_rng(3)
    for n in range(1, 120):
        text = (draw.integers(0, 3, n) * 40).astype(np.uint8)
        data, order = text.tobytes(), suffixes.suffix_array(text)
        assert order.tolist() == sorted(range(n), key=lambda i: data[i:])
        common = suffixes.common_prefixes(text, order)
        assert all(common[b] == len(os.path.commonprefix([data[a:], data[b:]])) for a, b in zip(order, order[1:]))


@pytest.mark.parametrize("block", [repeats.BLOCK_BYTES, 1_000])
def test_repeats_match_brute_force(docs, block, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    seen: set[bytes] = set()
    expected = {}
    for i, text in _texts():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - repeats.MATCH + 1):
            window = data[p : p + repeats.MATCH]
            if window in seen:
                gone[p : p + repeats.MATCH] = b"\1" * repeats.MATCH
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = len(data), sum(gone), hashlib.sha256(kept).hexdigest()
    found = repeats.repeat_report(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in found} == expected
    assert any(r.n_removed for r in found)


def test_shared_line_with_different_text_around_it_is_spread(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLED", 1)
    monkeypatch.setattr(repeats, "OFTEN", 40)
    draw = random.Random(3)
    line = "".join(draw.choices("abcdefgh ", k=90)).encode()
    own = ["".join(draw.choices("ijklmnop ", k=120)).encode() for _ in range(600)]
    texts = [a + line + b for a, b in zip(own, own[1:] + own[:1])] + [own[0][-8:] + line + own[1][:20]]
    rows = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string")
    nodes = [(-n, r.anchor) for r in repeats.anchors_to_split(rows).collect() for n in r.nodes]
    assert nodes
    runs: dict[int, list] = {}
    for batch in repeats._list_runs(iter([pa.RecordBatch.from_pylist([{"doc_id": i, "text": t.decode()} for i, t in enumerate(texts)])])):
        for r in batch.to_pylist():
            runs.setdefault(r["doc_id"], []).append(r)
    names = ["doc_id", "text", "places", "anchors"]
    columns = [[*runs], [texts[i].decode() for i in runs], *([[r[c] for r in v] + [n[i] for n in nodes] for v in runs.values()] for i, c in enumerate(("place", "anchor")))]
    shards: dict[int, set[bytes]] = {}
    for batch in repeats._cut_runs(iter([pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=names)])):
        for r in batch.to_pylist():
            shards.setdefault(r["anchor"], set()).add(r["run"])
    assert max(map(len, shards.values())) < 80
    found = {r.doc_id: r.n_removed for r in repeats.repeat_report(rows).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        gone = set()
        for p in range(len(text) - repeats.MATCH + 1):
            if text[p : p + repeats.MATCH] in seen:
                gone.update(range(p, p + repeats.MATCH))
            seen.add(text[p : p + repeats.MATCH])
        assert found[i] == len(gone)
    assert found[600] > 0


def _plain_fingerprint(text: str | None) -> int:
    """Each bit counted by itself over all shingles of three words."""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(v >> bit & 1 for v in values) > len(values))


def test_crowded_keys_are_cut_into_cells_without_losing_a_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 50)
    monkeypatch.setattr(simhash, "SAMPLED", 1)
    draw = random.Random(5)
    # Fingerprints that share their upper half, each followed by one a few bits away.
    values = {0, (1 << 64) - 1}
    for _ in range(400):
        value = 0xABCD_EF01 << 32 | draw.getrandbits(32)
        values |= {value, value ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(1, 5)))}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(signed)], "fp long, rep long")
    assert not simhash.crowded_keys(rows, 3).isEmpty()
    for bits in (0, 1, 3):
        found = {frozenset(r) for r in simhash.close_fingerprints(rows, bits).collect()}
        apart = [(a, b) for b in range(len(signed)) for a in range(b)]
        mask = (1 << 64) - 1
        assert found == {frozenset(p) for p in apart if ((signed[p[0]] ^ signed[p[1]]) & mask).bit_count() <= bits}


def test_near_duplicates_match_brute_force(docs):
    prints = {i: _plain_fingerprint(t) for i, t in _texts()}
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    label[a] = label[b] = min(label[a], label[b])
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", label[i]) for i in prints}


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 30])
def test_benchmark_passages_are_found_at_their_place(spark, block_words):
    item = "One two, three four five six seven eight nine TEN eleven"
    text = "Früh  ONE two three-four five six: seven eight nine ten. Then"
    docs = spark.createDataFrame([(1, text), (2, "short answer"), (3, None), (4, "one two three")], "doc_id long, text string")
    rows = [("a", item), ("b", "Short  answer!"), ("c", ""), (None, item), ("d", None)]
    items = spark.createDataFrame(rows, "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, items, block_words=block_words).collect()}
    assert (found[1].n_words, found[1].hit_words, found[1].item_ids) == (12, list(range(1, 11)), ["a"])
    assert text[found[1].spans[0].start : found[1].spans[0].end] == text[6:-6]
    assert found[2].item_ids == ["b"] and not found[3].hit_words and not found[4].hit_words


def test_benchmark_size_does_not_change_the_rows_found(spark):
    texts = ["a b c d e f g h", "x c d e", None, "a b c d", "é f g h a b c"]
    rows = [(i, t) for i in (1, 1, None, None, 2) for t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(str(i), t) for i, t in enumerate(["a b c", "c d e", "f g h", "b c d"])], "item_id string, text string")
    one, many = (
        sorted(map(repr, decontamination.find_passages(docs, items, window=3, block_words=n).collect())) for n in (1000, 2)
    )
    assert len(one) == len(rows) and one == many


def test_quality_statistics_and_votes(spark, docs):
    judged = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for i, text in _texts():
        words = (text or "").replace("\x0b", " ").split()
        runs = list(zip(words, words[1:], words[2:]))
        covered = {k + d for k, run in enumerate(runs) if runs.count(run) > 1 for d in range(3)}
        assert (judged[i].n_words, judged[i].n_repeat_words) == (len(words), len(covered))
    # Two rules that agree are trusted more than one that contradicts them.
    accuracy = quality_rules.fit_votes([((1, 1, -1), 50), ((-1, -1, -1), 30), ((1, 1, 1), 40)], 3)
    assert accuracy[0] > 0.9 > accuracy[2]
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def test_rule_ensemble_on_held_out_examples(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = rule_ensemble.fit_rule_ensemble(rule_ensemble.labelled_examples(docs, labels, "quality"))
    held = docs.join(labels, "doc_id").where("crc32(cast(doc_id AS string)) % 4 = 2")
    rows = held.select("quality", (model.score(held.text) >= 0.7).cast("int").alias("guess")).collect()
    assert sum(r.quality == r.guess for r in rows) >= 0.95 * len(rows)
    none = rule_ensemble.fit_rule_ensemble(docs.limit(0).selectExpr("text", "1 AS label"))
    assert none.score(docs.text) is not None and none.rules == []


def test_chat_round_trip_with_control_strings(spark):
    # Made-up turns that try to end themselves early.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "\\<s> a\\b <</SYS>>"), (1, 2, None, None), (2, 0, "tool", "[SAYS]")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in formatted.collect()}
    assert chat.read_turns(rows[1].text) == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert chat.read_turns(rows[2].text) == [("tool", "[SAYS]")]
    (span,) = rows[1].loss_spans
    assert chat.unescape(rows[1].text[span.start : span.end]) == turns[1][3]


def test_template_language():
    render = templates.compile_template("{% for m in ms %}{{ loop.index }}{{ m.a | upper }}{% if not loop.last %},{% endif %}{% endfor %}{{ 'a' + 'b' }}")
    assert render(ms=[{"a": "x"}, {"a": None}]).text == "1X,2ab"
    assert len(templates.fold(templates.parse("a{{ 'b' }}{% if 1 == 1 %}c{% endif %}"), templates.FILTERS)) == 1
    for bad in ("{{ open('x') }}", "{% if a %}", "{% for x in y %}{% endif %}", "{{ a[0] }}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(bad)


PAGE = """<html lang=de><head><title>T</title><script>var a="</p>";</script></head><body><header><p>Shop name</p></header>
<nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Title &amp; more</h1><p>First <b>para</b>graph with enough words to be read.<p>Second&nbsp;one,
over two lines.</p></article><aside class=sidebar><p>Other stories you may like to read today.</p></aside>
<section id="comments"><h3>Comments</h3><p>I disagree with all of this, said a reader.</p></section>
<form><label>Mail</label><input name=q></form><footer>Imprint</footer>"""


def test_main_text_of_a_made_up_page(spark):
    model = page_text.fit_blocks(page_text.labelled_pages())
    expected = "Title & more First paragraph with enough words to be read. Second one, over two lines."
    assert page_text.main_text(read_page(PAGE), model) == expected
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<p"), (4, "http://a.de/", PAGE)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.n_chars for r in sorted(found)] == [0, 0, 0, len(expected)]


def test_marginals_match_enumeration():
    blocks = read_page("<div><p>aaa</p><ul><li>b</li></ul></div>").blocks
    model = page_text.BlockModel({"tag p": 1.2, "tag ul": -0.7, "tag li": 0.3, "tag div": 0.2}, 0.8, 0.3, 0.4)
    total, true = 0.0, [0.0] * len(blocks)
    for case in range(1 << len(blocks)):
        on = [case >> i & 1 for i in range(len(blocks))]
        weight = model.root if on[0] else 1 - model.root
        for i, b in enumerate(blocks):
            weight *= np.exp(sum(model.sign.get(s, 0.0) for s in page_text.signs(b))) if on[i] else 1.0
            if i:
                below = model.below_main if on[b.parent] else model.below_other
                weight *= below if on[i] else 1 - below
        total += weight
        true = [t + weight * o for t, o in zip(true, on)]
    assert np.allclose(model.marginals(blocks), [t / total for t in true])


def test_page_language_uses_all_evidence(spark, mid_dir):
    docs, pages = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "pages"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "http://x.test/", "<html lang=fr>")], "page_id long, url string, html string")
    found = {r.page_id: r for r in page_language.page_languages(pages.unionByName(odd), docs).collect()}
    assert found[-2].lang == "fr" and found[-1].lang is None
    assert np.mean([r.lang == r.declared for i, r in found.items() if i >= 0]) > 0.95


def test_languages_that_were_not_learned(spark, mid_dir):
    docs, pages = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "pages"))
    # Made-up pages: Japanese declared and not, German declared as Japanese, no text but a language not learned.
    japanese = "<body><article><h1>\u5929\u6c17</h1><p>" + "\u4eca\u65e5\u306f\u5929\u6c17\u304c\u3044\u3044\u3067\u3059\u3002" * 20 + "</p></article>"
    german = docs.where("lang = 'de' AND length(text) > 2000").orderBy("doc_id").first().text
    texts = [
        f"<html lang=ja>{japanese}", f"<html>{japanese}", f"<html lang=ja><body><article><p>{german}</p></article>", "<html lang=ja>",
    ]
    rows = [(-i, f"http://made-up-{i}.test/", html) for i, html in enumerate(texts, 1)]
    made = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in page_language.page_languages(pages.unionByName(made), docs).collect()}
    assert [found[-i].lang for i in range(1, 5)] == ["ja", None, "de", "ja"]
    assert found[-1].probability > 0.9 and found[-2].probability is None


def test_longer_texts_do_not_count_against_their_language(spark):
    # Made-up languages with the same letters, one with texts five times as long.
    rows = [(i, "abcde edcba " * (1 + 4 * (i % 2)), ("xa", "xb")[i % 2]) for i in range(40)]
    model = page_language.fit_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["xa", "xb"]
    assert min(model.likelihood("bacde " * 20)) > -1


def test_rare_languages_are_learned(spark):
    # Made-up languages: one has two short texts among many of the other.
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(WORDS, k=200)), "xa") for i in range(300)] + [(i, "uv vu uuv", "xb") for i in (400, 401)]
    model = page_language.fit_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 20)
    assert model.languages == ["xa", "xb"]
    assert all(model.likelihood(w)[0] == 0 for w in WORDS)
    assert model.likelihood("uv vu")[1] == 0


@pytest.mark.parametrize("start", ["<p>", "", "<b>", "<body>", "</head><p>", "<img src=a>", "<noscript><p>No</p></noscript><div>"])
def test_head_without_end_tag(start):
    page = read_page(f"<html><head><meta charset=utf-8>\n<title>T</title><style>p {{}}</style>\n{start}Some text")
    assert "".join(t for _, t in page.pieces).strip() == "Some text"


@pytest.mark.parametrize("ids", [(1, 2, 3, 4, 5), (1, 1, None, None, None)])
def test_pipeline_stages_decide_by_row(spark, tmp_path, ids):
    draw = random.Random(7)
    a, b, c, shared = (" ".join(draw.choices(WORDS, k=60)) for _ in range(4))
    spark.createDataFrame([("q", c)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def run(stage, texts):
        docs = spark.createDataFrame([*zip(ids, texts, map(len, texts))], "doc_id long, text string, n_chars long")
        return sorted(r.text for r in stage(spark, docs, str(tmp_path)).collect())

    assert run(corpus_pipeline.keep_one_of_each, [a, a, b, b, c]) == sorted([a, b, c])
    assert run(corpus_pipeline.drop_leaks, [a, c, b, c, c]) == sorted([a, b])
    cut = run(corpus_pipeline.cut_repeats, [a + shared, b + shared, c, shared, "x"])
    assert len(cut) == 5 and sum(shared in t for t in cut) == 1


def test_remembered_words_stay_within_their_memory():
    known = KnownWords(vocabulary_file(), limit=20_000)
    fresh = KnownWords(vocabulary_file())
    for i in range(2000):
        for word in (" common", f" w{i}", f"x{i}."):
            assert known[word] == fresh[word]
        assert len(known) + len(known._older) < 200
    assert " common" in known or " common" in known._older
