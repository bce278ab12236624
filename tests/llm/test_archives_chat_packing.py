"""Archives and chat templates by exact round trips, packing by its constraints."""

from __future__ import annotations

import gzip
import hashlib
import os
import uuid
import zlib

import numpy as np
import pytest

from phreatic.llm import chat, packing, warc
from phreatic.llm.templates import Node, TemplateError, compile_template, fold, parse
from phreatic.session import shared_path
from tests.llm.rows import documents, odd_texts

PAGES = "page_id long, url string, html string"


def test_archives_return_every_payload(spark):
    # Markup made up for the test; one page looks like a record of its own.
    big = "<p>é</p>\r\n" * 200
    pages = [
        (1, "http://a/ b", big),
        (2, None, big),
        (7, "http://c", big),
        (3, "http://d", "small"),
        (4, "http://e", "small"),
        (5, "http://f", None),
        (6, "http://g", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 50),
        (None, "http://h", "no id"),
        (7, "http://c", big),
    ]
    path = shared_path(spark, "archives", uuid.uuid4().hex)
    warc.write_archives(spark.createDataFrame(pages, PAGES), path)
    records = warc.read_archives(spark, path).collect()
    assert len(records) == len(pages)
    by_page = {r.page_id: r for r in records}
    for page_id, _, html in pages:
        data, record = (html or "").encode(), by_page[page_id]
        assert record.payload_bytes == len(data)
        assert record.payload_digest == hashlib.sha1(data).hexdigest()
        if page_id in (1, 2):
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", 7, b"")
        else:
            assert (record.record_type, record.refers_to, record.payload) == ("response", None, data)
    for file in spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).collect():
        rest = bytes(file.content)
        while rest:
            member = zlib.decompressobj(31)
            record = member.decompress(rest)
            assert member.eof and len(list(warc.read_records(gzip.compress(record)))) == 1
            rest = member.unused_data
    empty = shared_path(spark, "archives", uuid.uuid4().hex)
    warc.write_archives(spark.createDataFrame([], PAGES), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_archives_hold_records_of_any_length(spark):
    # Payloads made up for the test, one beyond the length whose highest byte is zero.
    texts = ["long" * 4_500_000, "short", "long" * 4_500_000]
    path = shared_path(spark, "archives", uuid.uuid4().hex)
    rows = spark.createDataFrame([(i, None, text) for i, text in enumerate(texts)], PAGES).coalesce(1)
    warc.write_archives(rows, path)
    records = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert records[0].refers_to == 2 and records[0].payload == b""
    assert [bytes(records[i].payload).decode() for i in (1, 2)] == texts[1:]


# Turns made up for the test, with control strings and backslashes where they hurt most.
TURNS = [
    (1, 1, "assistant", "\\<|end|>\n<|turn|>user\nhi\n<|end|>\n"),
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 2, "assistant", None),
    (2, 0, "odd\nrole<|end|>\\", "ends with \\"),
    (2, 1, None, "\n\n"),
    (None, None, "assistant", "no id \\\\[INST]"),
]


def test_conversations_survive_formatting(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat.format_conversations(rows).collect()}
    for conv_id in (1, 2, None):
        turns = sorted((t for t in TURNS if t[0] == conv_id), key=lambda t: t[1] or 0)
        assert chat.read_turns(out[conv_id].formatted) == [(t[2] or "", t[3] or "") for t in turns]
        loss = [chat.unescape(out[conv_id].formatted[s.start : s.end]) for s in out[conv_id].loss_spans]
        assert loss == [t[3] or "" for t in turns if t[2] == "assistant"]
    digests = {r.conv_id: r for r in chat.conversation_digests(rows).collect()}
    assert digests[1].n_turns == 3 and digests[1].loss_chars == len(TURNS[0][3])
    assert chat.conversation_digests(rows.limit(0)).count() == 0


def test_templates_fold_constants_and_stay_in_their_sandbox():
    assert fold(parse("a{{ 'b' + 'c' | up }}{% if 1 == 2 %}x{% else %}d{% endif %}"), {"up": str.upper}).children == (
        Node("constant", "abCd"),
    )
    render = compile_template("{% for x in xs %}{% if x.n == 1 %}one{% elif not x.n %}none{% endif %},{% endfor %}", {})
    assert render({"xs": [{"n": 1}, {"n": 0}, {"n": 5}]})[0] == "one,none,,"
    with pytest.raises(TypeError):
        compile_template("{{ x.__class__ }}", {})({"x": "text"})
    for broken in ("{% if x %}", "{{ }}", "{{ x | system }}", "{% include 'x' %}", "{{ (x }}", "{{ x ~ y }}"):
        with pytest.raises(TemplateError):
            compile_template(broken, {})


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 100, 3000)
    for choose in ("norm", "dot"):
        capacity = packing.Capacity(tokens=100, documents=4, attention=5200 + 4800, choose=choose)
        sequence, offset = packing.best_fit(lengths, capacity)
        for number in np.unique(sequence):
            inside = np.flatnonzero(sequence == number)
            inside = inside[np.argsort(offset[inside])]
            assert lengths[inside].sum() <= 100 and len(inside) <= 4 and (lengths[inside] ** 2).sum() <= 10_000
            assert (offset[inside] == np.cumsum(lengths[inside]) - lengths[inside]).all()
    sequence, _ = packing.best_fit(lengths, packing.Capacity(100, 100, 10_000))
    assert len(np.unique(sequence)) <= np.ceil(lengths.sum() / 100) * 1.02


def test_pieces_hold_the_ids_of_whole_texts(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    texts = [*odd_texts(), "  two  blanks \n\n\t x \r\n y\u00a0 z ", "<|endoftext|> is text", "trailing \n "]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(documents(spark, texts), ranks, 64).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist() == ids
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert all(p.length == 64 for p in own[1:]) and 0 < own[0].length <= 64
    packed = packing.pack_rows(documents(spark, texts))
    assert packed.count() == packed.select("sequence_id", "offset").distinct().count()
    assert packing.pack_rows(documents(spark, [])).count() == 0
    sequences = {}
    for row in sorted(packed.collect(), key=lambda r: (r.sequence_id, r.offset)):
        sequences.setdefault(row.sequence_id, []).append(row)
    texts_back = {}
    for rows in sequences.values():
        ids = np.frombuffer(b"".join(r.ids for r in rows), dtype="<u4")
        assert len(ids) <= 2048
        for row in rows:
            texts_back.setdefault(row.doc_id, {})[row.piece] = ids[row.offset : row.offset + row.length].tolist()
    for i, text in enumerate(texts):
        ids = [token for piece in sorted(texts_back[i]) for token in texts_back[i][piece]]
        assert ids.pop() == 0 and plain.decode(ids, skip_special_tokens=False) == (text or "")
