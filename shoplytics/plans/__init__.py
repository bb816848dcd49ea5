"""Jobs: the cleaning pipeline, data-quality audits and the reports."""
