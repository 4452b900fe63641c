"""Drug safety: detect disproportionately reported reactions in adverse-event reports."""
