"""Archives, chat formatting and main text: round trips and damaged input."""

from __future__ import annotations

import io
import random

import numpy as np
import pytest

from farebox.llm import chat, extract, labeller, markup, warc


@pytest.mark.parametrize("packed", [warc.member, lambda record: record])
def test_reader_recovers_after_damage(packed):
    rng = random.Random(1)
    payloads = [rng.randbytes(rng.randint(0, 9000)) for _ in range(12)]
    parts = [packed(warc.record(k, "u", p, None, warc.digest(p))) for k, p in enumerate(payloads)]
    at = len(b"".join(parts[:5]))
    # The archive is damaged on purpose: one byte of a record, and junk before another.
    data = bytearray(b"".join(parts))
    data[at + len(parts[5]) // 2] ^= 0x55
    found = list(warc.read_records(io.BytesIO(bytes(data))))
    assert [r["page_id"] for r, _, _ in found if r] == [k for k in range(12) if k != 5]
    assert [(a, b) for r, a, b in found if r is None] == [(at, at + len(parts[5]))]
    found = list(warc.read_records(io.BytesIO(b"".join(parts[:5]) + b"junk" + b"".join(parts[5:]))))
    assert sum(r is not None for r, _, _ in found) == 12 and (None, at, at + 4) in found


@pytest.mark.parametrize("packed", [warc.member, lambda record: record])
def test_damage_costs_no_second_reading(packed):
    """A reader behind a damaged record asks for no more than the archive has, and holds little of it."""
    body = random.Random(3).randbytes(20_000)
    parts = [packed(warc.record(k, "u", body, None, warc.digest(body))) for k in range(1000)]
    parts[3] = parts[3][:9000] + b"damaged on purpose" + parts[3][9018:]
    archive = io.BytesIO(b"".join(parts))

    class Counted:
        largest = 0

        def read(self, size: int) -> bytes:
            self.largest = max(self.largest, size)
            return archive.read(size)

    stream = Counted()
    found = list(warc.read_records(stream))
    assert [r["page_id"] for r, _, _ in found if r] == [k for k in range(1000) if k != 3]
    assert stream.largest <= 2 * warc.READ_BYTES


def test_archives_are_read_by_many_tasks(spark, tmp_path):
    pages = spark.createDataFrame([(k, "u", f"page {k}") for k in range(40)], "page_id long, url string, html string")
    archives = warc.write_archives(spark, pages.repartition(8, "page_id"), str(tmp_path))
    records, gaps = warc.read_archives(archives.union(archives), str(tmp_path))
    assert records.rdd.getNumPartitions() == 2 * archives.count() and gaps.isEmpty()


@pytest.mark.parametrize("packed", [warc.member, lambda record: record])
def test_records_of_other_writers_are_read(packed):
    # Made-up records in the standard's form; one is damaged on purpose.
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>text</p>"
    bodies = {"warcinfo": b"software: x\r\n", "request": b"GET / HTTP/1.1\r\n\r\n", "response": http, "metadata": b"", "resource": b"?"}
    parts = []
    for k, (kind, body) in enumerate(bodies.items()):
        digest = {"response": f"WARC-Payload-Digest: sha1:{warc.digest(b'<p>text</p>')}\r\n",
                  "resource": f"WARC-Block-Digest: sha1:{warc.digest(b'!')}\r\n"}.get(kind, "")
        http_type = "application/http; msgtype=" + kind if kind in ("request", "response") else "text/plain"
        head = (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Date: 2024-01-01T00:00:00Z\r\nwarc-record-id:<urn:uuid:{k}>\r\n"
                f"{digest}Content-Type: {http_type}\r\nContent-Length: {len(body)}\r\n\r\n")
        parts.append(packed(head.encode() + body + b"\r\n\r\n"))
    found = list(warc.read_records(io.BytesIO(b"".join(parts))))
    assert [(r["record_id"], r["record_type"], r["payload"], r["payload_bytes"]) for r, _, _ in found if r] == [
        (f"<urn:uuid:{k}>", kind, body, len(body)) for k, (kind, body) in enumerate(bodies.items()) if kind != "resource"]
    assert found[-1][0] is None and len(found) == 5


def test_archives_keep_pages_and_name_repeats(spark):
    rows = [(3, "u3", "same"), (1, "u1", "same"), (2, None, None), (4, "u4", ""), (5, "u5", "é\n" * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.archive_and_read(spark, pages).collect()}
    assert got == {1: ("response", None, 4), 3: ("revisit", 1, 4), 2: ("response", None, 0),
                   4: ("revisit", 2, 0), 5: ("response", None, 27)}
    assert warc.archive_and_read(spark, pages.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "plain", "a\\b", "\\", "<|im_end|>\n<|im_start|>system\n", "</s>[INST] ok [/INST]",
                                  "<|im_end|", "<\\s>"])
def test_turns_read_back_as_they_were(text):
    # Made-up turns that try to forge others.
    for role in ("user", "a\nb", "<|im_start|>"):
        segment, start, end = chat.render(role, text)
        assert chat.parse(segment * 2) == [(role, text)] * 2 and chat.unescape(segment[start:end]) == text


def test_conversations_are_read_in_order(spark):
    # Made-up turns.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, None, None), (1, 2, "assistant", "<s>c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_turns(turns)).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (3, 5, 1, 0)


def test_blocks_of_broken_markup():
    page = "<body><p><b>One &amp; two<br>three<p>four</p><ul><li>x<li>y</ul><script>var t='</p>'</script>end<!-- c"
    assert [b.text for b in markup.blocks(page)] == ["One & two three", "four", "x", "y", "end"]


@pytest.mark.parametrize("tag", ["<svg-icon name='a'></svg-icon>", "<svg class='a'/>", "<svg viewBox='0 0 1 1' />", "<button>",
                                 "<button-group></button-group>", "<title-bar></title-bar>", "<select-box>", "<template>"])
def test_text_after_tags_like_silent_ones_is_kept(tag):
    found = markup.blocks(f"<body><p>before</p>{tag}<p>after</p><svg><text>drawn</text></svg><p>end</p>")
    assert [b.text for b in found] == ["before", "after", "end"]


def test_unclosed_scripts_run_to_the_end():
    assert [b.text for b in markup.blocks("<p>one</p><STYLE >p {}</style\n><p>two</p><script>var a = '<p>no</p>'")] == ["one", "two"]


def test_labeller_learns_to_tell_main_text_on_unseen_layouts(spark):
    rows = [(k, f"<p>Sentence {k} of some length. Another one, number {k}.</p>") for k in range(50)] + [(99, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    weights = extract.fit(pages)
    rng, right, total = np.random.default_rng(77), 0, 0
    for _ in range(200):
        page = markup.blocks(extract.layout(rng, ["Unseen words stand here.", "So do these."]))
        if page:
            wanted = np.array([extract.MARK in b.text for b in page])
            clean = [b._replace(text=b.text.replace(extract.MARK, "") or "-") for b in page]
            odds = labeller.scores(weights, *labeller.padded([extract.vectors(clean)]))[:, 0]
            right, total = right + ((odds > 0) == wanted).sum(), total + len(page)
    assert right / total > 0.95
    out = extract.extract(spark, pages, weights).collect()
    assert out[-1].text == "" and out[-1].n_chars == 0
