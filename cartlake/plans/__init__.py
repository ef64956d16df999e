"""Pipeline and maintenance jobs for the lake's landing, raw and curated layers."""
