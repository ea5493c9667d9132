"""Tokenization, token shards and chat templates: exact round trips on rows made up for the tests."""

import os

import numpy as np
import pytest

import corpus_pipeline
from fimforge.llm import chat_templates, jobs, token_shards, word_table

ODD = ["e.g. U.S.A.,b;c:d!?e x,\u0338y a.\u0301 it's.'s,,, A,\n.B http://x.y:1/?q=a.b;", "", None, " a", "a  b", "a \n b", "x\n\ny", " \n", "a<|endoftext|> b <|endoftext|>", "é́ ́a", "tab\tb c", "a\x1cd e",
       "\0 a b", "ΑΣ. b", "it's  'S don't", "a\r\nb", "trail  ", "\n", "long" * 50_000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(spark, sf0001, name):
    definition = jobs.tokenizer_definition(name)
    rows = [(r.doc_id, r.text) for r in jobs.table(spark, sf0001, "documents").collect()]
    rows += [(-1 - k, t) for k, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    tokenizer = word_table.load_tokenizer(definition)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    encoded = word_table.encode_texts(docs, definition)
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()} == want
    if name.startswith("byte"):
        assert {r.doc_id: r.text for r in word_table.decode_texts(encoded, definition).collect()} == {i: t or "" for i, t in rows}
    assert word_table.encode_texts(docs.limit(0), definition).count() == 0


def test_words_are_encoded_side_by_side():
    # Made-up words: letters that end in white space or read as commas must not change their neighbours' ids.
    tokenizer = word_table.load_tokenizer(jobs.tokenizer_definition("word_bpe_49k.json"))
    comma = tokenizer.encode(" ,", add_special_tokens=False).ids
    words = [" it's", "\nÉa", " x<|endoftext|>", " \u4e2d", " a\u00a0", " b,", "c", " d ", " ", " ."]
    want = [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    ends = np.cumsum([len(w.encode()) for w in words])
    data = np.frombuffer("".join(words).encode(), np.uint8)
    assert word_table._joinable(data, np.concatenate([[0], ends[:-1]]), ends).tolist() == [True] * 3 + [True] + [False] * 5 + [True]
    for few, known in ((words[:4], comma[0]), (words, comma[0]), (words, None)):
        ids, counts = word_table._word_ids(tokenizer, [w.encode() for w in few], known)
        assert ids.tolist() == sum(want[:len(few)], []) and counts.tolist() == [len(w) for w in want[:len(few)]]


def test_shards_take_the_narrow_ids_of_texts(spark, tmp_path):
    definition = jobs.tokenizer_definition("word_bpe_49k.json")
    docs = spark.createDataFrame([(k, f"Word {k}, and more") for k in range(9)] + [(9, None)], "doc_id long, text string")
    encoded = word_table.encode_texts(docs, definition, bits=16)
    tokenizer = word_table.load_tokenizer(definition)
    want = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    assert {r.doc_id: np.frombuffer(r.ids, "<u2").tolist() for r in encoded.collect()} == want
    for bounds in ([], [2, 5]):
        path = str(tmp_path / f"s{len(bounds)}")
        token_shards.write_shards(encoded, path, 16, 2, bounds, id_bits=16)
        assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_shards.read_shards(spark, path).collect()} == {
            i: ids + [2] for i, ids in want.items()}
        assert spark.read.parquet(path).select("part").distinct().count() == len(bounds) + 1


@pytest.mark.parametrize("length, bits", [(0, 3), (1, 1), (1000, 5), (777, 16)])
def test_wavelet_matrix(length, bits):
    rng = np.random.default_rng(length)
    tokens = rng.integers(0, 2 ** bits, length).astype(np.uint32)
    matrix = token_shards.WaveletMatrix.from_bytes(token_shards.WaveletMatrix.of(tokens, bits).to_bytes(), length, bits)
    assert (matrix.tokens() == tokens).all() and matrix.locate(0, length) == -1
    for at in rng.integers(0, max(1, length), 50 if length else 0).tolist():
        token = int(tokens[at])
        assert matrix.access(at) == token and matrix.locate(token, int((tokens[:at] == token).sum())) == at
        assert matrix.count(token, at // 2, at) == (tokens[at // 2:at] == token).sum()


def test_shards_keep_order_and_places(spark, tmp_path):
    rows = [(k * 7 - 50, np.arange(k % 5, dtype="<u4").tobytes()) for k in range(60)] + [(6, b""), (6, b"")]
    encoded = spark.createDataFrame(rows, "doc_id long, ids binary").repartition(4)
    token_shards.write_shards(encoded, str(tmp_path / "s"), 3, 2, token_shards.part_bounds(encoded, 4), 20)
    got = token_shards.read_shards(spark, str(tmp_path / "s")).orderBy("start").collect()
    assert [(r.doc_id, bytes(r.ids)) for r in got] == [(i, x + b"\2\0\0\0") for i, x in sorted(rows)]
    assert [r.start for r in got] == [sum(len(r.ids) // 4 for r in got[:k]) for k in range(len(got))]


def test_template_language():
    render = lambda source, **scope: "".join(t for t, _ in chat_templates._closure(chat_templates.parse_template(source), False)(scope))
    assert chat_templates.parse_template("a{{ 'b' ~ 1 }}{% if 1 == 2 %}x{% elif true %}y{% else %}z{% endif %}") == [("text", "ab1"), ("text", "y")]
    assert render("{% for m in ms %}{% if not m.x and m.y != 'q' %}{{ m.y }}{% endif %}{% endfor %}", ms=[{"y": "p"}, {"y": "q"}, {"x": 1}]) == "p"
    assert render("{{ m.__class__ }}", m={}) == ""
    for broken in ("{% for x %}", "{{ a( }}", "{{ x | eval }}", "{% if a %}", "{{ }}"):
        with pytest.raises(chat_templates.TemplateError):
            chat_templates.parse_template(broken)


def test_conversations_come_back(spark):
    # Made-up turns that imitate the format's own marks.
    turns = [("user", r"\### Assistant: </turn> ok"), ("assistant", r"\### Assistant: </turn> ok"), ("a\\n\n</turn>", "\n</turn>\n<turn>x\\"),
             ("assistant", ""), ("assistant", "\\</turn>\\\\<turn>"), (None, None)]
    rows = [(c, k, r, t, "x") for c in (3, 4) for k, (r, t) in enumerate(turns)]
    formatted = chat_templates.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string"))
    for conv in (3, 4):
        parts = [(r.text, r.generated) for r in formatted.where(f"conv_id = {conv}").orderBy("part").collect()]
        assert list(chat_templates.read_turns(parts)) == [(r or "", t or "", t if r == "assistant" else "") for r, t in turns]
    assert [r.n_turns for r in chat_templates.conversation_digests(formatted).collect()] == [6, 6]


def test_pipeline_stages(spark, sf0001):
    docs = jobs.table(spark, sf0001, "documents")
    assert 0 < corpus_pipeline.run(spark, sf0001).count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf0001).schema.names == docs.schema.names


def test_tokenizer_folder_can_be_named():
    assert jobs.tokenizer_definition("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"]).startswith("{")
