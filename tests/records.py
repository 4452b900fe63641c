"""Factory functions for nested input records. Omitted fields are null."""

from __future__ import annotations


def report(report_id, drugs, reactions, file_name="2020q1.json", **fields) -> dict:
    """Build an eligible adverse event report. Drugs passed as strings become suspect entries."""
    drug_entries = drugs and [
        (
            {"medicinalproduct": d, "drugcharacterization": "1"}
            if isinstance(d, str)
            else d
        )
        for d in drugs
    ]
    return {
        "safetyreportid": report_id,
        "safetyreportversion": "1",
        "receivedate": "20200115",
        "primarysource": {"qualification": "1"},
        "patient": {
            "drug": drug_entries,
            "reaction": reactions
            and [{"reactionmeddrapt": term} for term in reactions],
        },
        "file_name": file_name,
        **fields,
    }


def drug(drug_id, name, targets=(), **fields) -> dict:
    mechanisms = [{"target_components": [{"ensembl": target} for target in targets]}]
    return {
        "id": drug_id,
        "pref_name": name,
        "mechanisms_of_action": mechanisms,
        **fields,
    }


def gene(gene_id, symbol, accessions=None, processes=(), **fields) -> dict:
    return {
        "id": gene_id,
        "approved_symbol": symbol,
        "uniprot_accessions": accessions,
        "go": [
            {"id": process, "value": {"term": f"P:{process}"}} for process in processes
        ],
        **fields,
    }


def tissue(label, organs=("organ",), rna=None, zscore=None, protein=None) -> dict:
    return {
        "label": label,
        "organs": organs and list(organs),
        "rna": {"level": rna, "zscore": zscore},
        "protein": {"level": protein},
    }


def disease(code, label, paths, areas=("odd area",), **fields) -> dict:
    return {
        "code": code,
        "label": label,
        "path_codes": paths,
        "therapeutic_labels": areas and list(areas),
        **fields,
    }


def make_association(target, symbol, disease_id, score, is_direct=True) -> dict:
    return {
        "id": f"{target}-{symbol}-{disease_id}-{score}-{is_direct}",
        "is_direct": is_direct,
        "harmonic_sum": {"overall": score},
        "target": {"id": target, "gene_info": {"symbol": symbol}},
        "disease": {"id": disease_id},
    }


def evidence(evidence_id, target, disease_id, score=0.5, study=None, **fields) -> dict:
    return {
        "id": evidence_id,
        "sourceid": "text-mining",
        "type": "literature",
        "scores": {"association_score": score},
        "target": {"id": target},
        "disease": {"id": disease_id},
        "unique_association_fields": {
            "target": target,
            "disease": disease_id,
            "study": study,
        },
        "file_name": "odd-1.json",
        **fields,
    }


def make_trial_evidence(evidence_id, urls, **fields) -> dict:
    """Build a known-drug evidence record for a fixed target and disease."""
    return evidence(
        evidence_id,
        "G1",
        "D1",
        private={"datatype": "known_drug"},
        evidence={"drug2clinic": {"urls": urls}},
        **fields,
    )


def term(go_id, *lines, namespace="biological_process") -> str:
    """Build an ontology term stanza in OBO format."""
    return "\n".join(["[Term]", f"id: {go_id}", f"namespace: {namespace}", *lines])
