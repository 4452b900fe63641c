"""Schemas of the input dumps. Reading JSON with a schema saves a full pass over the files."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

REPORTS = """
    safetyreportid string, safetyreportversion string, serious string, seriousnessdeath string,
    receivedate string,
    primarysource struct<qualification: string>,
    patient struct<
        reaction: array<struct<reactionmeddrapt: string>>,
        drug: array<struct<
            medicinalproduct: string, drugcharacterization: string,
            openfda: struct<
                generic_name: array<string>, brand_name: array<string>,
                substance_name: array<string>>>>>
"""

DRUGS = """
    id string, pref_name string, synonyms array<string>, trade_names array<string>,
    mechanisms_of_action array<struct<target_components: array<struct<ensembl: string>>>>
"""

GENES = """
    id string, biotype string, approved_symbol string, approved_name string, hgnc_id string,
    uniprot_accessions array<string>,
    go array<struct<id: string, value: struct<term: string>>>,
    _private struct<facets: struct<`pathway-codes`: array<string>>>,
    tractability struct<
        `small-molecule`: struct<score: double, buckets: array<bigint>>,
        antibody: struct<score: double, buckets: array<bigint>>>,
    ortholog array<struct<species: string, symbol: string>>
"""

EXPRESSION = """
    gene string,
    tissues array<struct<
        label: string, organs: array<string>,
        rna: struct<level: bigint, zscore: bigint>, protein: struct<level: bigint>>>
"""

DISEASES = """
    code string, label string, definition string, therapeutic_labels array<string>,
    path_codes array<array<string>>
"""

_ASSOCIATION_ENTITY_FIELDS = """
    target struct<id: string, gene_info: struct<symbol: string>>,
    disease struct<id: string, efo_info: struct<label: string>>
"""
ASSOCIATIONS = f"""
    id string, is_direct boolean,
    harmonic_sum struct<
        overall: double,
        datasources: struct<
            `text-mining`: double, trial_registry: double, cohort_scan: double,
            model_screen: double, tissue_panel: double, family_study: double>,
        datatypes: struct<
            literature: double, known_drug: double, genetic_association: double,
            animal_model: double, rna_expression: double>>,
    {_ASSOCIATION_ENTITY_FIELDS}
"""
DYNAMIC_ASSOCIATIONS = f"""
    id string, is_direct boolean,
    harmonic_sum struct<
        overall: double, datasources: map<string, double>, datatypes: map<string, double>>,
    {_ASSOCIATION_ENTITY_FIELDS}
"""

_EVIDENCE_CONTENT = """
    id string, sourceid string, type string, private struct<datatype: string>,
    scores struct<association_score: double>,
    target struct<id: string, target_name: string, activity: string, target_class: array<string>>,
    disease struct<id: string>,
    drug struct<id: string, molecule_type: string>,
    evidence struct<
        drug2clinic: struct<
            clinical_trial_phase: struct<label: string>, status: string,
            urls: array<struct<url: string>>>,
        target2drug: struct<mechanism_of_action: string>>
"""
EVIDENCE = f"""{_EVIDENCE_CONTENT},
    unique_association_fields struct<
        target: string, disease: string, study: string, variant: string, drug: string>
"""
AUDITED_EVIDENCE = f"{_EVIDENCE_CONTENT}, unique_association_fields map<string, string>"
EVIDENCE_IDENTITY = """
    id string, sourceid string, type string, unique_association_fields map<string, string>
"""

INTERACTIONS = (
    "interactora_uniprot_name string, interactorb_uniprot_name string, mi_score double"
)

VARIANTS = """
    chr_id string, position bigint, ref_allele string, alt_allele string,
    cadd struct<raw: double, scaled: double>, af struct<pop_a: double, pop_b: double>
"""

TRIPLES = "subject string, object string, score double"


def merge_schemas(declared: DataType, inferred: DataType | None) -> DataType:
    """Recursively add fields found only in ``inferred`` to ``declared``, keeping declared types."""
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(merge_schemas(declared.elementType, inferred.elementType))
    if isinstance(declared, StructType) and isinstance(inferred, StructType):
        inferred_types = {field.name: field.dataType for field in inferred}
        merged_fields = [
            StructField(f.name, merge_schemas(f.dataType, inferred_types.get(f.name)))
            for f in declared
        ]
        return StructType(
            merged_fields
            + [field for field in inferred if field.name not in declared.names]
        )
    return declared
