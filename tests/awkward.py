"""Small input tables that are dense with edge cases.

All data is synthetic, including the names, the email addresses and the deliberately corrupted
bytes and JSON.
"""

import hashlib
import json
import math
import random
from datetime import date, timedelta

from tests.support import utc_timestamp

BUSINESS_UNITS = [
    "Risk",
    "Risk",
    "Legal",
    "Compliance",
    "risk",
    "Treasury",
    "*",
    "all",
    "",
    None,
]
SENSITIVITY_LEVELS = ["public", "internal", "confidential", "restricted"] * 3 + [
    "PUBLIC",
    "unlabelled",
    None,
]
ROLES = ["admin", "compliance_officer", "analyst", "llm_app"]
USERS = ["svc-assistant", *(f"u0000{n}@corp.example" for n in range(1, 8))]
STRATEGIES = ["cosine_sql", "vector_index", "hybrid", "HYBRID", None]
DATE_STRINGS = [
    *[
        "2023-01-31",
        "2024-01-01",
        "2024-02-29",
        "2024-06-29",
        "2024-06-30",
        "2025-12-31",
    ]
    * 3,
    *[
        " 2024-03-01　",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "0000-01-01",
        "2023-02-29",
    ],
    *["2024-2-3", "2024-03-15T00:00", "٢٠٢٤-01-01", " ", None],
]
WORDS = "the record must shall audit Access GDPR árbol keep 42 review policy key log".split()

FILES = {
    "plain.txt": b"TITLE\nhello world",
    "copy of plain.TXT": b"TITLE\nhello world",
    "spanish.md": "﻿## Política\fALCANCE\nTexto para control".encode(),
    ".hidden": b"A\nx must y\nB\nC\nz\nD",
    "_draft.tar.gz": b"A\n\nB\fC",
    "empty.": b"",
    "blank": b" \f\t\f\n",
    "100%25 #2 [a]+b*?.txt": b"A\r\nb\rc\r\r\nRESTRICTED ANNEX\r\n- keep\r\nA\nagain",
    "a:b {c,d}\\e.pdf": " POLÍTICA texto\u0085ǅ X\x1cNº 1\x1fY\x0bⅣ 規則\n規則".encode(),
    "..double": b"x\nISO-27001\n2024\n## Purpose\npci\fdss, PCI-DSS and iso 27001; sox. Contracts",
    "naïve 📄.html": "𝐀must mustard _must_ MUST,shall\n• item\n-no\n* required required".encode(),
    ".plain.txt.crc": b"conversion 3, Rev. 3 rev 4..5 VERSION: 2.10.1.\nrev\n7 version 1.rev 2",
    "tables.txt": b"a|b|c\nx\n1\t2|3\f\ta|b\t\n|x|",
    "signed.txt": b"Designed by\f/S/ owner\fsignatures\f(Signature)",
    "outline.txt": b"1. SCOPE\na\n1.1.1 DEEP\n1.2 CONTROLS, SCOPE\fb\f2 CONFIDENTIAL\n2.1. X\nc",
    "outline_r2.txt": b"3..1 UNRESTRICTED\nn\n1. SCOPE\na\n1.1.1 DEEP\nnew\n2.1. X\nc\n2.1. X\nc",
    "labels.txt": b"Control Narrative; control-narrative. policy POLICY procedure HIPAA gdpr",
    "long title.txt": ("📄" * 254 + " tail\nbody").encode(),
    "many sections.txt": "".join(f"H{n}\nline {n}\n" for n in range(1002)).encode(),
    "chunk borders.txt": "".join(
        f"PART\n{' 　'.join(f'📄{n}' for n in range(size))}\n"
        for size in (1, 450, 451, 500, 501, 950, 951, 1401)
    ).encode(),
    "garbled.txt": "R�sum� \x00\x01 §§".encode(),
    "latin1.txt": b"Revisi\xf3n",
    "surrogate.txt": b"a\xed\xa0\x80b",
    "overlong.txt": b"a\xc0\xafb",
    "cut.txt": b"ab\xe2\x82",
}

DELIVERIES = {
    "_first.csv": 'id,name\r\nD1,plain.txt,,Risk\r\n\r\n"D99","a, b.txt","", x ,,,,,,,e,extra',
    "without id.csv": "header\r\n,only.txt\r\n",
    ".second.csv": "﻿header\n\nD1,blank,wiki\nD1,blank,wiki\nD2\n#D3,hash.txt\n,,,,,,,,,,\n",
    "third [1].csv": "\n\nheader after empty lines\nD99,later.txt,null,NULL\n",
    "empty.csv": "",
    "header only.csv": "document_id,file_name",
}

ANSWERS = [
    "Keep the record. [CIT-01]",
    "[CIT-02][CIT-01] audit [CIT-002] log [CIT-02]",
    "review[CIT-03]policy [CIT-00] [CIT-99999999999999999999] [CIT-00]",
    "[cit-01] [CIT-1] (CIT-01) [CIT-٠١]",
    "There is INSUFFICIENT Evidence.",
    "insufficient evidence [CIT-07]",
    "　 ",
    None,
]
MALFORMED_PAYLOADS = [
    '[{"marker":"CIT-01","label":"cut',
    '[{"marker":"CIT-01"}',
    '{"marker":"CIT-01"}',
    '[{"marker":"CIT-01"}] trailing',
    '[{"marker":"CIT-01"}]]',
    "[],[]",
    "[{'marker':'CIT-01'}]",
    '[{"marker":"CIT-01"},null]',
    '[{"marker":"CIT-01"},3]',
    '[{"marker":"CIT-01"},[]]',
    '["CIT-01"]',
    "[[]]",
    "null",
    "",
]
EDGE_CASE_PAYLOADS = [
    " [ ] ",
    "[{}]",
    '[{"marker":1,"label":{"a":[1]},"more":2}]',
    None,
]


def awkward_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    document_ids = [f"D{n}" for n in range(60)] + [" ", "d1", "Ｄ1", "📄"]
    manifest = _make_manifest_rows(rng, document_ids)
    chunks = _make_chunks(rng, document_ids)
    query_log = _make_query_log(rng, chunks)
    return {
        "landing_files": [
            {
                "file_name": name,
                "modified_ts": utc_timestamp(1, month=rng.choice([5, 6])),
                "content": content,
            }
            for name, content in FILES.items()
        ],
        "manifest_rows": manifest,
        "manifest_deliveries": [
            {
                "delivery_name": name,
                "delivered_ts": utc_timestamp(rng.choice([1, 2])),
                "csv_text": text,
            }
            for name, text in DELIVERIES.items()
        ],
        "bronze_history": _with_duplicates(rng, _make_bronze_rows(rng, manifest)),
        "document_reviews": _make_reviews(rng, document_ids),
        "published_chunks": _with_duplicates(rng, chunks),
        "chunk_vectors": _with_duplicates(rng, _make_embeddings(rng, chunks)),
        "user_entitlements": _with_duplicates(rng, _make_entitlements(rng)),
        "pending_questions": _make_questions(rng),
        "query_log": _with_duplicates(rng, query_log),
        "feedback_events": _with_duplicates(rng, _make_feedback(rng, query_log)),
        "eval_samples": _with_duplicates(
            rng, _make_eval_samples(rng, query_log, chunks)
        ),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(
            [None, " ", "?!", "Keep the log", "keep, THE log!", "see [CIT-[CIT-09]09]."]
        )
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 9)))


def _random_vector(rng: random.Random) -> list[float | None] | None:
    valid = [rng.gauss(0, 3) for _ in range(64)]
    if rng.random() < 0.6:
        return valid
    invalid = [
        [bad_value, *valid[1:]] for bad_value in (None, math.nan, math.inf, -math.inf)
    ]
    return rng.choice(
        [*invalid, None, [], [-0.0] * 64, valid[:3], valid[:3], *[[1.0] * 64] * 6]
    )


def _random_chunk_ids(
    rng: random.Random, chunks: list[dict]
) -> list[str | None] | None:
    candidate_ids = [chunk["chunk_id"] for chunk in chunks] + ["gone", None]
    return (
        None if rng.random() < 0.1 else rng.choices(candidate_ids, k=rng.randint(0, 4))
    )


def _make_manifest_rows(rng: random.Random, document_ids: list[str]) -> list[dict]:
    random_entries = [
        (
            rng.choice([*document_ids, *["D1"] * 30, None]),
            rng.choice([*FILES, "PLAIN.TXT", None]),
        )
        for _ in range(140)
    ]
    final_entries = [
        ("D50", "outline.txt"),
        ("D50", "latin1.txt"),
        ("D50", "outline_r2.txt"),
    ]
    rows = [
        {
            "line_no": 3 * i,
            "document_id": document_id,
            "file_name": file_name,
            "source_system": rng.choice(["wiki", "Mail", None]),
            "business_unit": rng.choice(
                ["Risk", "Risk", " LEGAL ", "Treasury ", " ", None]
            ),
            "regulatory_domain": rng.choice(
                ["GDPR", " sox", "pci-dss", "Local", "\t", None]
            ),
            "document_type": rng.choice(
                ["policy", " Contract", "CONTROL-narrative", "x2y", None]
            ),
            "sensitivity_level": rng.choice([*SENSITIVITY_LEVELS, " Internal "]),
            "effective_date": rng.choice(DATE_STRINGS),
            "expiration_date": rng.choice(DATE_STRINGS),
            "owner_name": rng.choice(['Doe, "JJ" \\', " ", "%s {x}", None]),
            "owner_email": rng.choice([" A@Corp.example", None]),
        }
        for i, (document_id, file_name) in enumerate(
            [*random_entries, *zip(document_ids, [*FILES, *FILES]), *final_entries]
        )
    ]
    rng.shuffle(rows)
    return rows


def _make_bronze_rows(rng: random.Random, manifest: list[dict]) -> list[dict]:
    def make_row(document_id: str | None, file_name: str, content: bytes) -> dict:
        return {
            "document_id": document_id,
            "source_path": f"/old/{file_name}",
            "file_name": file_name,
            "file_extension": rng.choice(["txt", "md", "html", "pdf", "TXT", ""]),
            "ingest_ts": utc_timestamp(rng.choice([1, 3, 10, 17])),
            "file_size_bytes": len(content),
            "source_system": rng.choice(["wiki", None]),
            "checksum": hashlib.sha256(content).hexdigest(),
            "content_path": f"/kept/{file_name}",
        }

    ingested_rows = [
        make_row(
            entry["document_id"],
            entry["file_name"],
            rng.choice([content, content + rng.randbytes(2)]),
        )
        for entry in rng.choices(manifest, k=150)
        if (content := FILES.get(entry["file_name"])) is not None
    ]
    chain_ids = rng.sample(range(1000), 40)
    chain_rows = [
        make_row(f"C{chain_id}", "gone.txt", b"link %d" % (position + offset))
        for position, chain_id in enumerate(chain_ids)
        for offset in (0, 1)
    ]
    rows_by_key = {
        (r["document_id"], r["checksum"], r["ingest_ts"]): r
        for r in ingested_rows + chain_rows
    }
    return list(rows_by_key.values())


def _make_reviews(rng: random.Random, document_ids: list[str]) -> list[dict]:
    return [
        {
            "review_id": i,
            "document_id": rng.choice([*document_ids, "unknown"]),
            "reviewed_ts": rng.choice(
                [
                    utc_timestamp(1),
                    utc_timestamp(1),
                    utc_timestamp(30, 23),
                    utc_timestamp(1, month=7),
                ]
            ),
            "owner_org": rng.choice(["Team A", " team b ", "", None]),
            "assessed_risk": rng.choice(
                [0.0, 0.3, 0.8, 1.0, -0.1, 7.0, math.nan, None]
            ),
        }
        for i in range(90)
    ]


def _make_chunks(rng: random.Random, document_ids: list[str]) -> list[dict]:
    labels = [
        "T §1, p.2",
        'Q "x" \\ / 📄\n §2, p.007',
        "p.1234567890",
        "p.3\n",
        "",
        None,
    ]
    parent_ids = rng.choices([*document_ids[:30], *["D1"] * 15, "withdrawn"], k=240)
    return [
        {
            "chunk_id": f"{document_id}:sec_001:{parent_ids[:i].count(document_id)}",
            "document_id": document_id,
            "chunk_index": parent_ids[:i].count(document_id),
            "chunk_text": _random_text(rng),
            "citation_label": rng.choice(labels),
            "sensitivity_level": rng.choice(SENSITIVITY_LEVELS),
            "business_unit": rng.choice(BUSINESS_UNITS),
            "gold_created_ts": utc_timestamp(2),
        }
        for i, document_id in enumerate(parent_ids)
    ]


def _make_embeddings(rng: random.Random, chunks: list[dict]) -> list[dict]:
    return [
        {
            "chunk_id": chunk["chunk_id"],
            "document_id": rng.choice([chunk["document_id"]] * 9 + ["elsewhere"]),
            "embedding_model": rng.choice(["emb-v2"] * 8 + ["emb-v1", None]),
            "embedding_dim": rng.choice([64] * 12 + [0, 3, None]),
            "embedding_vector": _random_vector(rng),
            "index_status": rng.choice(
                ["ready"] * 9 + ["pending", "pending", "error", None]
            ),
            "indexed_ts": utc_timestamp(day),
        }
        for chunk in [*chunks, {"chunk_id": "gone", "document_id": "D1"}]
        for day in rng.sample([1, 2, 3, 4], rng.choice([0, 1, 1, 1, 2, 3]))
    ]


def _make_entitlements(rng: random.Random) -> list[dict]:
    nested_group_rows = [(f"g{n}", f"g{n + 1}", None) for n in range(17)]
    group_rows = [
        ("g17", "analyst", "Risk"),
        ("g2", "g6", None),
        ("g9", "g7", "Legal"),
        ("loop", "loop", "all"),
        ("desk", "compliance_officer", None),
        ("llm_app", None, "Compliance"),
    ]
    user_rows = [
        (USERS[0], "llm_app", "Risk"),
        (USERS[1], "g0", ""),
        (USERS[2], "desk", None),
        (USERS[2], "analyst", None),
        (USERS[3], "admin", None),
        (USERS[4], None, None),
        (USERS[5], "loop", "*"),
        (USERS[5], rng.choice(ROLES[2:]), None),
        (USERS[7], "admin", "Legal"),
    ]
    fields = ("principal", "member_of", "business_unit")
    return [
        dict(zip(fields, row)) for row in nested_group_rows + group_rows + user_rows
    ]


def _make_request(rng: random.Random, query_id: str) -> dict:
    authorized_requesters = [
        (USERS[0], "llm_app"),
        (USERS[1], "analyst"),
        (USERS[2], ROLES[1]),
        (USERS[3], "admin"),
    ]
    random_requester = (rng.choice([*USERS, None]), rng.choice([*ROLES, "g0", None]))
    principal, role = rng.choice(
        [*authorized_requesters, random_requester, random_requester]
    )
    return {
        "query_id": query_id,
        "query_ts": utc_timestamp(rng.choice([2, 3, 3, 10, 30]))
        - timedelta(microseconds=rng.choice([0, 1])),
        "requester_principal": principal,
        "requester_role": role,
        "business_unit": rng.choice([*BUSINESS_UNITS, "Risk", None, None]),
        "sensitivity_level": rng.choice(SENSITIVITY_LEVELS),
        "question_text": _random_text(rng),
        "retrieval_strategy": rng.choice(STRATEGIES),
        "top_k": rng.choice([1, 3, 3, 12, 120, 2**31 - 1, 0, -1, None]),
    }


def _make_questions(rng: random.Random) -> list[dict]:
    return [
        _make_request(rng, f"P{i}")
        | {
            "doc_type": rng.choice([None] * 6 + ["policy", "contract", "Policy"]),
            "effective_from": rng.choice(
                [None] * 5 + [date(2024, 1, 1), date(1, 1, 1)]
            ),
            "effective_to": rng.choice([None] * 5 + [date(2024, 6, 29)]),
            "embedding_model": rng.choice(["emb-v2"] * 8 + ["emb-v1", None]),
            "question_vector": _random_vector(rng),
        }
        for i in range(150)
    ]


def _make_query_log(rng: random.Random, chunks: list[dict]) -> list[dict]:
    def make_payload(index: int) -> str | None:
        fixed_payloads = MALFORMED_PAYLOADS + EDGE_CASE_PAYLOADS
        if index < len(fixed_payloads):
            return fixed_payloads[index]
        markers = rng.choices(
            ["CIT-01", "CIT-002", "CIT-1", "CIT-00", "[CIT-01]", None], k=2
        )
        return json.dumps(
            [
                {"marker": m, "label": rng.choice(chunks)["citation_label"]}
                for m in markers
            ]
        )

    return [
        _make_request(rng, f"Q{i}")
        | {
            "retrieved_chunk_ids": _random_chunk_ids(rng, chunks[:25]),
            "response_text": rng.choice(ANSWERS),
            "citation_payload": make_payload(i),
            "latency_ms": rng.choice(
                [0, 5, 5, rng.randrange(900), 2**31 - 1, -1, None]
            ),
            "feedback_rating": rng.choice([1, 5, 0, 9, None, None]),
        }
        for i in range(300)
    ]


def _make_feedback(rng: random.Random, query_log: list[dict]) -> list[dict]:
    unknown_request = {"query_id": "unknown", "requester_principal": USERS[1]}
    return [
        {
            "feedback_id": i,
            "query_id": request["query_id"],
            "feedback_ts": utc_timestamp(rng.choice([1, 20])),
            "principal": rng.choice(
                [request["requester_principal"]] * 4 + [USERS[6], None]
            ),
            "feedback_rating": rng.choice([1, 2, 3, 4, 5, 0, 6, None]),
        }
        for i, request in enumerate(
            rng.choices([*query_log[:25], unknown_request], k=120)
        )
    ]


def _make_eval_samples(
    rng: random.Random, query_log: list[dict], chunks: list[dict]
) -> list[dict]:
    def random_score() -> float | None:
        return rng.choice([0.0, 0.25, 1.0, 1.5, -1.0, math.nan, None])

    return [
        {
            "eval_sample_id": f"E{i}",
            "created_ts": utc_timestamp(rng.choice([1, 8, 15])),
            "query_id": rng.choice(
                [None, None, rng.choice(query_log)["query_id"], "unknown"]
            ),
            "question_text": rng.choice(["Keep the log", "keep, THE log!", "?!", None]),
            "expected_answer": rng.choice([_random_text(rng), *ANSWERS[:2]]),
            "expected_citations": _random_chunk_ids(rng, chunks[:4]),
            "actual_answer": rng.choice(ANSWERS),
            "actual_citations": _random_chunk_ids(rng, chunks[:4]),
            "groundedness_score": random_score(),
            "relevance_score": random_score(),
            "compliance_score": random_score(),
            "review_status": rng.choice(
                ["pending", "approved", "rejected", "manual-escalation", None]
            ),
        }
        for i in range(160)
    ]
