"""Chat text, web archives and secret findings, on small invented rows."""

from __future__ import annotations

import hashlib
import os
import time

from quire.llm import chat_format, secret_scan, web_archive

#: Invented turns; some quote the template's control strings or their escaped forms.
TURNS = [
    (1, 1, "assistant", r"Use <\/s> or [\\INST] here </s>"),
    (1, 0, "user", "[INST]user[/INST]</s>"),
    (2, 0, "user", None),
    (2, 1, None, "tail <"),
    (2, 2, "assistant", "a\nb $1 \\"),
    (2, 2, "assistant", "a\nb $1 \\"),
    (None, None, "assistant", ""),
]


def test_conversations_come_back_from_their_text(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    found = chat_format.format_conversations(turns)
    rows = {r.conv_id: r for r in found.withColumn("turns", chat_format.parse(found["formatted"])).collect()}
    assert all(r.intact for r in rows.values()) and len(rows) == 3
    assert [tuple(t) for t in rows[1].turns] == [("user", TURNS[1][3]), ("assistant", TURNS[0][3])]
    assert [t.text for t in rows[2].turns] == ["", "tail <", "a\nb $1 \\", "a\nb $1 \\"]
    digests = {r.conv_id: r for r in chat_format.format_digests(turns).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256(TURNS[0][3].encode()).hexdigest()
    assert digests[2].loss_chars == 2 * len(TURNS[4][3])
    assert chat_format.format_digests(turns.limit(0)).count() == 0


def test_archives_store_equal_pages_once(spark, scratch_dir):
    page = "<p>é</p>" * 30
    rows = [(3, "u3", page), (1, "u1", page), (2, None, "x"), (4, "u4", "x"), (5, "u5", None), (-8, "u8", 2 * page), (-5, "u9", 2 * page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archives(pages, f"{scratch_dir}/archive")
    found = web_archive.archived_pages(web_archive.read_archives(spark, f"{scratch_dir}/archive")).collect()
    size, digest = len(page.encode()), hashlib.sha256(page.encode()).hexdigest()
    by_id = {r.page_id: tuple(r)[1:] for r in found}
    assert by_id[1] == (size, digest, "response", None) and by_id[3] == (size, digest, "revisit", 1)
    assert all(by_id[i][2] == "response" for i in (2, 4, 5)) and len(found) == 7
    assert by_id[-5][2:] == ("revisit", -8)
    web_archive.write_archives(pages.limit(0), f"{scratch_dir}/none")
    assert web_archive.read_archives(spark, f"{scratch_dir}/none").count() == 0


def _record(name: str) -> bytes:
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: {name}\r\nContent-Length: 5\r\n\r\n"
    return head.encode() + b"hello\r\n\r\n"


def test_damaged_archives_are_salvaged(spark, scratch_dir):
    """The damage is deliberate: a cut record, and a broken byte in a compressed one."""
    a, b, c = (_record(name) for name in "abc")
    plain = a + b[:-12] + c
    found = list(web_archive.salvage(plain))
    assert [r.get("problem") is None for r in found] == [True, False, True]
    assert (found[1]["start"], found[1]["length"]) == (len(a), len(b) - 12)
    members = [web_archive.compress_records([x]) for x in (a, b, c)]
    broken = members[0] + members[1][:20] + b"\0\0\0" + members[1][23:] + members[2]
    with open(os.path.join(scratch_dir, "x.warc.gz"), "wb") as file:
        file.write(broken)
    rows = web_archive.read_archives(spark, scratch_dir).orderBy("start").collect()
    assert [r.headers["warc-record-id"] for r in rows if r.problem is None] == ["a", "c"]
    assert [(r.start, r.length) for r in rows if r.problem] == [(len(members[0]), len(members[1]))]
    assert sum(r.length for r in rows) == len(broken)


def test_records_before_the_damage_are_kept():
    """One compressed member of 100 records, deliberately cut at nine tenths."""
    records = [_record(hashlib.sha256(b"%d" % i).hexdigest()) for i in range(400)]
    member = web_archive.compress_records([b"".join(records)])
    found = list(web_archive.salvage(member[: len(member) * 9 // 10]))
    assert 300 < sum("problem" not in r for r in found) < 400


def test_digests_of_crawls_are_checked():
    for digest, sound in (("sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N", True), ("sha1:AAAA", False), ("blake3:x", True)):
        record = _record("a").replace(b"Content-Length", b"WARC-Payload-Digest: " + digest.encode() + b"\r\nContent-Length")
        assert ["problem" not in r for r in web_archive.salvage(record)] == [sound]


def test_long_archives_take_time_in_proportion():
    """Each unpacked step looks at its own bytes only."""
    members = web_archive.compress_records([_record("a")]) * 30_000
    started = time.monotonic()
    assert sum(1 for _ in web_archive.salvage(members)) == 30_000
    assert time.monotonic() - started < 20


def test_forest_tells_keys_from_checksums(spark):
    """All keys and checksums here are made up."""
    rows = []
    for i in range(300):
        code, key = hashlib.sha1(b"%d" % i).hexdigest(), i % 2
        lead = 'token = "' if key else "commit "
        rows.append((i, "a" if i % 3 else None, f"some words {lead}{code} and more", code, key))
    findings = spark.createDataFrame(rows, "doc_id long, path string, text string, finding string, is_secret int")
    model = secret_scan.train(findings.where("doc_id < 200"), ["some", "words"])
    held_out = findings.where("doc_id >= 200").select("doc_id", "path", "text")
    scored = secret_scan.score(held_out, model, ["some", "words"]).collect()
    assert len(scored) == 100
    assert sum((r.probability >= 0.5) == (r.doc_id % 2 == 1) for r in scored) >= 95
    empty = spark.createDataFrame([(1, None, None), (2, "a", "")], "doc_id long, path string, text string")
    assert secret_scan.score(empty, model, []).count() == 0


def test_every_run_of_a_word_is_a_candidate(spark):
    """The ids and keys here are made up."""
    a, b, c = (hashlib.sha1(x).hexdigest() for x in (b"a", b"b", b"c"))
    text = f'see {{"id":"{a}","n":1,"token":"{b}"}} then api key {c} end'
    rows = secret_scan.find_candidates(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    found = [(r.doc_id, r.word_number, r.candidate, r.before_1, r.after_1) for r in rows.collect()]
    assert found == [(1, 1, a, "id:", "n:"), (1, 1, b, "token:", "then"), (1, 5, c, "key", "end")]


def test_dotted_tokens_and_folders_train_the_forest(spark):
    """All tokens are made up.  Only the folder tells real ones from samples; no two files share a path."""
    rows = []
    for i in range(400):
        token = ".".join(hashlib.sha1(b"%d %d" % (i, part)).hexdigest() for part in range(3))
        folder = "config" if i % 2 else "fixtures"
        rows.append((i, f"app{i}/{folder}/file{i}.json", f'bearer "{token}" here', f'"{token}"', i % 2))
    findings = spark.createDataFrame(rows, "doc_id long, path string, text string, finding string, is_secret int")
    held_out = findings.where("doc_id >= 300").select("doc_id", "path", "text")
    found = secret_scan.find_secrets(held_out, findings.where("doc_id < 300")).collect()
    assert {r.doc_id for r in found} == set(range(301, 400, 2))
    assert all(r.candidate.count(".") == 2 for r in found)
    assert secret_scan.find_secrets(held_out.limit(0), findings.limit(0)).count() == 0
    assert secret_scan.find_secrets(held_out, findings.limit(0)).count() == 0
