"""A plain-Python, single-machine version of the exact pair features.

Used only by tests as a brute-force oracle: it reads the small input tables
with pyarrow and recomputes tokens, stems, hash buckets, inverse document
frequencies and every exact per-pair feature with ordinary loops, so the
Spark jobs can be compared with it value by value.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from porter2_plain import stem as porter2

_SEP = re.compile(r"[ \t\n\r\f\x0b]")
_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$")
_TRIM = re.compile(r"^[ \t\n\r\f\x0b]+|[ \t\n\r\f\x0b]+$")


def tokenize(text):
    if text is None:
        return None
    if text == "":
        return [""]
    low = text.lower()
    stripped = re.sub(r"[ \t\n\r\f\x0b]+$", "", low)
    if stripped == "":
        return []
    return _SEP.split(stripped)


def _to_int32(x):
    x &= 0xFFFFFFFF
    return x - (1 << 32) if x & 0x80000000 else x


def _rotl(x, r):
    x &= 0xFFFFFFFF
    return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF


def _mix_k1(k1):
    k1 = (k1 * 0xCC9E2D51) & 0xFFFFFFFF
    k1 = _rotl(k1, 15)
    return (k1 * 0x1B873593) & 0xFFFFFFFF


def _mix_h1(h1, k1):
    h1 ^= k1
    h1 = _rotl(h1, 13)
    return (h1 * 5 + 0xE6546B64) & 0xFFFFFFFF


def _fmix(h1, length):
    h1 ^= length
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & 0xFFFFFFFF
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & 0xFFFFFFFF
    h1 ^= h1 >> 16
    return h1


def spark_string_hash(s, seed=42):
    """Spark SQL's hash() of a string: Murmur3 x86 32-bit, tail bytes mixed one by one."""
    data = s.encode("utf-8")
    n = len(data)
    aligned = n - n % 4
    h1 = seed & 0xFFFFFFFF
    for i in range(0, aligned, 4):
        word = int.from_bytes(data[i : i + 4], "little")
        h1 = _mix_h1(h1, _mix_k1(word))
    for i in range(aligned, n):
        b = data[i]
        if b >= 128:
            b -= 256
        h1 = _mix_h1(h1, _mix_k1(b & 0xFFFFFFFF))
    return _to_int32(_fmix(h1, n))


def bucket(s, n=10_000):
    return spark_string_hash(s) % n


def label_of(text):
    if text is None:
        return None
    t = _TRIM.sub("", text)
    return float(t) if _DECIMAL.match(t) else None


class PlainPipeline:
    def __init__(self, data_dir, stop_words, num_buckets=10_000):
        self.stop = set(stop_words)
        self.n = num_buckets
        j = pq.read_table(f"{data_dir}/judgments.parquet").to_pylist()
        d = pq.read_table(f"{data_dir}/descriptions.parquet").to_pylist()
        a = pq.read_table(f"{data_dir}/product_attributes.parquet").to_pylist()
        self.judgments = {}
        for r in j:
            self.judgments.setdefault(r["id"], r)
        self.descriptions = d
        names, values = defaultdict(set), defaultdict(set)
        products = set()
        for r in a:
            if r["product_uid"] is None:
                continue
            products.add(r["product_uid"])
            if r["name"] is not None:
                names[r["product_uid"]].add(r["name"])
            if r["value"] is not None:
                values[r["product_uid"]].add(r["value"])
        self.attr_docs = {
            p: " ".join(sorted(names[p])) + " " + " ".join(sorted(values[p])) for p in products
        }
        self._stem_cache = {}

    def filtered(self, text):
        toks = tokenize(text)
        return None if toks is None else [t for t in toks if t not in self.stop]

    def stems(self, text):
        toks = self.filtered(text)
        if toks is None:
            return None
        out = []
        for t in toks:
            if t not in self._stem_cache:
                self._stem_cache[t] = porter2(t)
            out.append(self._stem_cache[t])
        return out

    def valid(self):
        return {i: r for i, r in self.judgments.items() if label_of(r["relevance"]) is not None}

    def tf(self, stems):
        return Counter(bucket(s, self.n) for s in stems)

    def idf(self, docs_with_weight):
        n_docs = 0
        df = Counter()
        for stems, w in docs_with_weight:
            if stems is None:
                continue
            n_docs += w
            for b in set(bucket(s, self.n) for s in stems):
                df[b] += w
        return {b: math.log((n_docs + 1.0) / (df.get(b, 0) + 1.0)) for b in range(self.n)}, n_docs, df

    def pair_features(self):
        valid = self.valid()
        title = {i: self.stems(r["product_title"]) for i, r in valid.items()}
        query = {i: self.stems(r["search_term"]) for i, r in valid.items()}
        desc_rows = [(r["product_uid"], self.stems(r["product_description"])) for r in self.descriptions]
        attr = {p: self.stems(t) for p, t in self.attr_docs.items()}
        by_product = defaultdict(list)
        for p, s in desc_rows:
            by_product[p].append(s)
        pairs = []
        for i, r in valid.items():
            for s in by_product.get(r["product_uid"], []):
                pairs.append((i, r["product_uid"], s))
        idf_t, _, _ = self.idf([(title[i], 1) for i in valid])
        idf_q, _, _ = self.idf([(query[i], 1) for i in valid])
        idf_d, _, _ = self.idf([(s, 1) for _, s in desc_rows])
        filled = {p: attr.get(p, [""]) for p in {p for _, p, _ in pairs}}
        idf_a, _, _ = self.idf([(filled[p], 1) for _, p, _ in pairs])

        def vec(stems, idf):
            if stems is None:
                return {}
            return {b: c * idf[b] for b, c in self.tf(stems).items()}

        def cos(u, v):
            nu = math.sqrt(sum(x * x for x in u.values()))
            nv = math.sqrt(sum(x * x for x in v.values()))
            if nu * nv == 0:
                return 0.0
            return sum(w * v.get(b, 0.0) for b, w in u.items()) / (nu * nv)

        def comm(a, q):
            if a is None or q is None:
                return 0
            ca, cq = Counter(a), Counter(q)
            return sum(min(ca[s], cq[s]) for s in cq)

        def jacc(c, a, q):
            if a is None or q is None or len(a) + len(q) == 0:
                return 0.0
            return c / (len(a) + len(q))

        out = []
        for i, p, d in pairs:
            t, q, a = title[i], query[i], filled[p]
            qv = vec(q, idf_q)
            length = len(q) if q is not None else 0
            ct, cd, ca = comm(t, q), comm(d, q), comm(a, q)
            out.append(
                {
                    "id": i,
                    "product_uid": p,
                    "label": label_of(valid[i]["relevance"]),
                    "cos_title_t": cos(qv, vec(t, idf_t)),
                    "cos_desc_t": cos(qv, vec(d, idf_d)),
                    "cos_attr_t": cos(qv, vec(a, idf_a)),
                    "jacc_title": jacc(ct, t, q),
                    "jacc_desc": jacc(cd, d, q),
                    "jacc_attr": jacc(ca, a, q),
                    "comm_title": ct,
                    "comm_desc": cd,
                    "comm_attr": ca,
                    "query_length": length,
                    "title_ratio": ct / length if length else 0.0,
                    "desc_ratio": cd / length if length else 0.0,
                    "attr_ratio": ca / length if length else 0.0,
                }
            )
        return out
