"""Edge-case rows for every table. All rows, including malformed lines, are synthetic test data."""

from __future__ import annotations

from tests.records import (
    make_association,
    disease,
    drug,
    evidence,
    gene,
    report,
    term,
    tissue,
    make_trial_evidence,
)

_ROOT_TERM_ID = "GO:0008150"
_NAMES_ONLY_IN_LISTS = {
    "drugcharacterization": "1",
    "openfda": {
        "generic_name": [None, "ODDÖL"],
        "brand_name": [],
        "substance_name": ['a"b\\c\n'],
    },
}

_REPORTS = [
    {"file_name": "2020q1.json"},
    report("o1", None, ["rash"]),
    report("o2", ["oddöl"], None),
    report("o3", [], []),
    report(
        "o4", [None, _NAMES_ONLY_IN_LISTS], [None, "", "Rash", "RASH", "rash ", None]
    ),
    {**report("o5", [], []), "patient": {"reaction": [None, None], "drug": [{}]}},
    report(None, ["oddöl"], ["rash"]),
    report("", ["twin", " oddöl", ""], ["itch"]),
    # Versions of one report: two with different drug-reaction pairs and one with a fatal outcome.
    report("o6", ["oddöl"], ["rash"], safetyreportversion="2", receivedate="20200229"),
    report(
        "o6", ["oddane"], ["itch"], safetyreportversion="010", receivedate="20110101"
    ),
    report(
        "o6",
        ["oddane"],
        ["faint"],
        safetyreportversion="1234567890",
        seriousnessdeath="1",
    ),
    *(report(f"o7{n}", ["oddöl", "oddane"], ["rash", "itch"]) for n in range(3)),
    *(
        report(
            "o8", ["oddane"], ["rash"], receivedate=date, safetyreportversion=version
        )
        for date, version in [
            ("20190229", "-1"),
            ("20190101\n", "3\n"),
            ("2019-1-1", " 2"),
            ("00000101", "٣"),
            ("15821010", ""),
            ("99991231", None),
        ]
    ),
    report(
        "o9", ["nobody knows"], ["rash"], receivedate="20300101", primarysource=None
    ),
]

_DRUGS = [
    {"id": "DRUG0"},
    drug(
        "DRUG1", "Oddöl", ["G1", "G1", None, "no gene"], synonyms=[None, "TWIN", "twin"]
    ),
    drug("DRUG2", None, ["G1"], trade_names=["Oddane", "Twin", ""]),
    {
        "id": "DRUG3",
        "mechanisms_of_action": [
            None,
            {},
            {"target_components": [None, {"ensembl": "G2"}]},
        ],
    },
]

_GENES = [
    {"id": "G0"},
    gene(
        "G1",
        "ODD1",
        ["P1", "P1", None],
        ["T4", "T4", "T5"],
        _private={},
        tractability={},
    ),
    gene(
        "G2",
        "ODD2",
        ["P2", "SHARED"],
        ["T5"],
        tractability={"antibody": {"buckets": [None]}},
    ),
    gene("G3", "ODD2", ["SHARED", "P3"], ["T5", "unknown"]),
    gene("G4", None, [], go=[None, {}, {"id": "T4"}, {"value": {"term": "P:no id"}}]),
    *(gene(f"RING{n}", f"RING{n}", [f"R{n}"]) for n in range(4)),
]

_EXPRESSION = [
    {"gene": gene_id, "tissues": tissues}
    for gene_id, tissues in {
        "G0": None,
        "G1": [tissue(None, rna=9), tissue("skin", rna=1), tissue("skin", rna=5)],
        "G2": [
            None,
            {},
            tissue(None, [None], zscore=3),
            tissue("skin", None, protein=1),
        ],
        "G3": [tissue("skin", ["organ", "organ"], rna=5), tissue("Skin", [], rna=-1)],
        "G4": [tissue(None, rna=4)],
        "no gene": [],
    }.items()
]

_DISEASES = [
    {"code": ""},
    disease("///", "slashes", [[""]]),
    disease("D0", None, [None, [], [None]], None),
    disease(
        "http://a/D1//",
        "odd",
        [["AREA", "D1"], None, ["AREA", None, "D1"]],
        ["x", None, "x"],
    ),
    disease(
        "http://b/D1", "Odd", [["D2", "D1"]], definition='one\ntwo\r\n\t"three" \\   🧬'
    ),
    disease("http://a/D2", "odd", [["D2", "AREA", "D2", "other"]]),
    disease("http://a/D3", "on no path", [["AREA"]]),
]

_ASSOCIATIONS = [
    {"id": "bare"},
    {"id": "only direct", "is_direct": True},
    make_association("G1", "ODD1", "D1", 0.5),
    make_association("G1", "odd1", "D1", 0.5),
    make_association("G1", "ODD1", "D2", 0.1),
    make_association("G1", "ODD1", "D3", 0.0),
    make_association("G2", "ODD2", "D1", 1.0),
    make_association("G2", "ODD2", "D2", 1.0),
    make_association("G3", "ODD2", "D2", 0.2),
    make_association("G3", None, "D1", 0.9),
    make_association("G4", "ODD4", "D1", None),
    make_association("G4", "ODD4", None, 0.7),
    make_association(None, "ODD5", "D1", 0.7),
    make_association("G0", "ODD0", "D1", 0.7, is_direct=None),
]

_EVIDENCE = [
    {"file_name": "odd-1.json"},
    {"file_name": "only broken.json", "broken_line": '{"id": "cut sho'},
    evidence("e1", "G1", "D1", 0.2, study="a,b"),
    evidence("e1", "G1", "D1", 0.2, study="a,b"),
    evidence("e1", "G1", "nowhere", 0.1, study="null", file_name="odd-2.json"),
    evidence("e1", "G1", "nowhere", 0.9, sourceid="cohort_scan"),
    evidence("e2", "G1", "D1", None, study="(x\\)$1", sourceid=None),
    evidence("e3", "G1", "D1", 0.3, study="", sourceid="another source"),
    evidence(None, "G2", "D2", 0.4, study="NULL"),
    evidence("e4", None, "D1"),
    evidence("e5", "G2", None),
    make_trial_evidence("t1", None),
    make_trial_evidence("t2", []),
    make_trial_evidence(
        "t3", [None, {"url": None}, {"url": "b"}, {"url": "a"}, {"url": "b"}]
    ),
    make_trial_evidence("t4", None, drug={"id": "DRUG1", "molecule_type": "small"}),
    make_trial_evidence("t5", [], drug={"id": "no drug"}),
]

_INTERACTIONS = [
    dict(
        zip(
            ["interactora_uniprot_name", "interactorb_uniprot_name", "mi_score"], values
        )
    )
    for values in [
        (None, None, None),
        ("P1", None, 0.9),
        ("P1", "P1", 0.9),
        ("P1", "P2", 0.45),
        ("P1", "SHARED", None),
        ("P3", "P2", 0.46),
        ("p1", "P3", 0.9),
        *((f"R{n}", f"R{(n + 1) % 4}", 0.9) for n in range(4)),
    ]
]

_STANZAS = [
    "",
    "[Term]",
    "[Term]\nalt_id: T0\nname: no id",
    "[Term] \nid: T0",
    "[Typedef]\nid: T0",
    term("T1", f"is_a: {_ROOT_TERM_ID}", "name: ", "name: second"),
    term("T2", "is_a:  T1  ! two spaces", "is_a: T2", "is_a: ", "is_a:T1", " is_a: T3"),
    term(
        "T3",
        "is_a: T2",
        "is_a: T5",
        "relationship: part_of",
        "relationship:  regulates  T1 !",
    ),
    term(
        "T4",
        "name: b",
        "is_a: T3",
        'def: "is_obsolete: true"',
        "is_obsolete: true ! maybe",
    ),
    term("T4", "name: a", "is_a: T2", "is_a: T3", "id: T9"),
    term("T5", "is_a: T4", "is_a: T6", "is_a: T7"),
    term("T6", "is_a: T4", "is_obsolete: true"),
    term("T7", "is_a: T4", namespace="molecular_function"),
    term("T8", "name: cut off\r", "is_a: unknown"),
    term(_ROOT_TERM_ID, "is_a: T1"),
]

_PROTEIN_LINES = [
    *(
        ("info.tsv", line)
        for line in ["p1\tODD1\t1\t", "p2\tODD2\t\t", "p2\tALIAS\t1\tx"]
    ),
    *(("info.tsv", line) for line in ['p3\t"Q\t1\tx', "\tNOPID\t1\tx", "p4\t\t1\tx"]),
    *(("info.tsv", line) for line in ["p5\tENSG5\t1\tx", "p6\tSHORT"]),
    *(
        ("links.txt", line)
        for line in [
            "p1 p3 0 0 0 1 0 0 0 701",
            "p2 p3 NA x -1 007 1.5 1234567890  999",
            "p1 p1 0 0 0 1 0 0 0 900",
            "p1 p2 0 0 0 1 0 0 0 700",
            "p3 p4 0 0 0 1 0 0 0 900",
            "p3 p5 0 0 0 1 0 0 0 900",
            " p1 0 0 0 1 0 0 0 900",
            "p3 p1 0 0 0 +1 0 0 0 900",
            "p3 p1 0 0 0 1 0 0 0 900\r",
            "p3 p1 0 0 0 1 0 0 0 900 ",
            " " * 9,
        ]
    ),
    ("other.txt", "p3 p2 0 0 0 1 0 0 0 900"),
]

_VARIANTS = [
    {
        "chr_id": chromosome,
        "position": position,
        "ref_allele": ref,
        "alt_allele": alt,
        **scores,
    }
    for chromosome, position, ref, alt, scores in [
        ("1", -1, "", " A ", {"cadd": {"raw": 1e-320, "scaled": 0.1 + 0.2}}),
        (
            "MT",
            2**62,
            'A\t"C"',
            "G\nT\\",
            {"af": {"pop_a": float("inf"), "pop_b": float("nan")}},
        ),
        ("X", 1, "#A", "null", {"cadd": {}}),
        ("01", 1, "A", "C", {}),
    ]
]

_VECTORS = [
    None,
    [],
    [0.0] * 64,
    [1.0] * 63,
    [None] + [1.0] * 63,
    [float("nan")] + [1.0] * 63,
    [float("-inf")] + [1.0] * 63,
    *([scale] * 64 for scale in (1.0, 1.0, 2.0**100, 2.0**-100, -1.0)),
]

_FIRST_FREE_ID = 10**9

EDGE_CASE_ROWS = {
    "adverse_reports": _REPORTS,
    "drugs": _DRUGS,
    "blocked_reactions": [{"reactions": " FAINT "}, {"reactions": "\titch"}],
    "genes": _GENES,
    "gene_expression": _EXPRESSION,
    "diseases": _DISEASES,
    "associations": _ASSOCIATIONS,
    "evidence": _EVIDENCE,
    "interactions": _INTERACTIONS,
    "ontology_stanzas": [
        {"stanza_id": n, "stanza": stanza}
        for n, stanza in enumerate(_STANZAS, _FIRST_FREE_ID)
    ],
    "protein_lines": [
        {"line_id": n, "file_name": file_name, "line": line}
        for n, (file_name, line) in enumerate(_PROTEIN_LINES, _FIRST_FREE_ID)
    ],
    "genome_variants": _VARIANTS,
    "saved_model": [{"item": "endless", "vector": [float("inf")] * 300}],
    "model_lookups": [{"lookup_id": _FIRST_FREE_ID, "item": "endless"}],
    "embeddings": [
        {"vec_id": n, "embedding": vector}
        for n, vector in enumerate(_VECTORS, _FIRST_FREE_ID)
    ],
}
