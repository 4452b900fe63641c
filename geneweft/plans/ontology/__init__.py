"""Parse the biological process ontology from OBO text and derive paths and ancestors."""
