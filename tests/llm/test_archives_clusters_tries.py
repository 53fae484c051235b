"""WARC archives, centroid clusters and conversation tries on small made-up rows, against direct computations."""

import base64
import hashlib
import io
import math
import re

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from alphaframe.llm.centroid_clusters import cluster_vectors, nearest
from alphaframe.llm.conversation_trie import conversation_trie, end_digests, gather_turns
from alphaframe.llm.warc_archive import parse_warc, read_warc, write_warc
from alphaframe.session import scratch_path

PAGES = "page_id long, url string, html string, digest string, same string"  # the last two clash with own names


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def archive(spark, rows, **settings):
    folder = scratch_path(spark, "warc_test")
    write_warc(spark.createDataFrame([(*row, "x", "y") for row in rows], PAGES).repartition(3), folder, **settings)
    return folder, sorted(map(tuple, read_warc(spark, folder).collect()), key=repr)


def expected_records(rows, least=0):
    out = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        same = [i for i, _, other in rows if (other or "").encode() == payload and i is not None]
        revisit = page_id is not None and len(payload) >= least and page_id > min(same)
        out.append((page_id, url, "revisit" if revisit else "response", min(same) if revisit else None, sha1(payload),
                    len(payload), None if revisit else payload))
    return sorted(out, key=repr)


def test_archives_give_back_every_page(spark):
    rows = [(i, f"http://a.example/{i}", f"<p>{'same words again ' * (i % 7)}</p>") for i in range(40)]
    rows += [(90, None, None), (91, "", ""), (92, "http://b.example/?q=a%20b", "P*M\x18\0\0\0\0" * 3), (None, "http://n.example/", ""),
             (93, "http://c.example/", "ñ日本\U0001f600" * 90_000), (90, None, None), (94, "http://d.example/", "\r\n\r\nWARC/1.1\r\n")]
    for least in (0, 12):
        assert archive(spark, rows, min_revisit_bytes=least)[1] == expected_records(rows, least)


def test_files_hold_one_frame_a_record_behind_their_dictionary(spark):
    rows = [(i, f"http://a.example/{i}", f"<html><body>{i} {'words that all pages share ' * 9}</body></html>") for i in range(60)]
    folder, _ = archive(spark, rows)
    for row in spark.read.format("binaryFile").load(folder).collect():
        content = bytes(row["content"])
        assert content[:4] == b"\x5d\x2a\x4d\x18" and content.count(b"\x28\xb5\x2f\xfd") == len(list(parse_warc(pa.py_buffer(content)))) + 1
        size = int.from_bytes(content[4:8], "little")
        dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(content[8:8 + size]))
        first = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(io.BytesIO(content[8 + size:])).read(10)
        assert first.startswith(b"WARC/1.1")


def test_a_damaged_archive_is_an_error():
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Payload-Digest: sha1:AAAA\r\n"
              b"Content-Length: 20\r\n\r\nHTTP/1.1 200 OK\r\n\r\nx\r\n\r\n")
    with pytest.raises(ValueError, match="digest"):
        list(parse_warc(pa.py_buffer(zstandard.compress(record))))


def test_no_pages_and_no_vectors(spark):
    assert archive(spark, [])[1] == []
    assert cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
    nodes, ends = conversation_trie(spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>"))
    assert nodes.collect() == [] and end_digests(ends).collect() == []


def direct_clusters(rows, k, rounds, size, scale, seed):
    kept = [(i, [math.floor(float(x) * scale) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            mine = [v for (_, v), (_, at) in zip(kept, found) if at == n]
            centroids[n] = [sum(column) // len(mine) for column in zip(*mine)] if mine else centroids[n]
    found = assign()
    total = {n: sum(d for d, at in found if at == n) for n in range(len(centroids))}
    return sorted(((i, n, d, total[n], sum(total.values()), centroids[n]) for (i, _), (d, n) in zip(kept, found)), key=repr)


def test_clusters_equal_a_direct_computation(spark):
    draw = np.random.default_rng(3)
    rows = [(i, (draw.normal(size=4) + i % 5).astype(np.float32).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 400)] + [(7, rows[7][1]), (7, rows[8][1]), (None, rows[9][1])]
    rows += [(500, None), (501, [1.0]), (502, [1.0, None, 1.0, 1.0]), (503, [math.nan] * 4), (504, [math.inf] * 4), (505, [0.0] * 4),
             (506, [-1000.0] * 4)]
    vectors = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster int, point string")
    found = cluster_vectors(vectors, k=6, rounds=3, dimensions=4).collect()
    assert sorted(((r["vec_id"], r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], r["centroid"]) for r in found),
                  key=repr) == direct_clusters(rows, 6, 3, 4, 64, 1)
    assert np.mean([r["compared"] for r in found]) < 4  # pivots rule out more than a third of the centroids


def test_equally_near_centroids_go_to_the_first():
    points, centroids = np.array([[0, 0], [5, 0]]), np.array([[2, 0], [-2, 0], [2, 0]])
    far = np.sqrt(((points[:, None] - centroids) ** 2).sum(2))
    assert [x.tolist() for x in nearest(points, far, centroids, centroids)[:2]] == [[0, 0], [4, 9]]


def direct_trie(conversations):
    """Every node's figures, straight from its definition."""
    told = {c: tuple((role or "", text or "") for role, text in turns or []) for c, turns in conversations if c is not None}
    members = {}
    for c, turns in told.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
    out, gone_on = [], {path[:-1] for path in members if path}
    for path, ids in members.items():
        below = [other for other in members if other[:len(path)] == path]
        ends = ",".join(str(c) for c in sorted(c for c in ids if told[c] == path))
        out.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                    sum(len(other) == len(path) + 1 for other in below),
                    sum(other not in gone_on for other in below),
                    sum((len(members[other]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1])) for other in below if other),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_tries_equal_a_direct_computation(spark):
    # Made-up chat turns.
    hello, more, bye = ("user", "hello to you"), ("assistant", "one  two\tthree"), ("user", "bye\n")
    told = [(1, [hello, more]), (2, [hello, more, bye]), (3, [hello, more]), (10, [hello]), (4, [hello, bye]), (5, []), (6, None),
            (7, [(None, None), ("", "x")]), (8, [("user", "hello to yo"), ("u", "x")]), (9, [hello, more, bye]), (None, [hello]),
            (-3, [("us", "erhello to you")]), (11, [bye] * 300)]
    nodes, ends = conversation_trie(spark.createDataFrame(told, "conv_id long, turns array<struct<role: string, text: string>>"))
    empty = hashlib.sha256(b"").hexdigest()
    found = [(r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"],
              r["ends_sha256"] or empty) for r in nodes.join(end_digests(ends), "node", "left").collect()]
    assert sorted(found, key=repr) == direct_trie(told)


def test_turns_are_gathered_in_order(spark):
    # Made-up chat turns.
    rows = [(1, 2, "user", "c", 0), (1, None, "user", "a", 0), (1, 1, None, "b", 0), (1, 2, "assistant", None, 0), (None, 1, "user", "lost", 0)]
    turns = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")).collect()
    assert [(r["conv_id"], [tuple(x) for x in r["turns"]]) for r in turns] == [(1, [("user", "a"), ("", "b"), ("assistant", ""), ("user", "c")])]
