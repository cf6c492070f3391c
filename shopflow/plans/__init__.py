"""End-to-end analyses: category report, page funnel, area products, ad clicks, and the report entry points."""
