"""End-to-end pipelines that read an input and write tables to an output directory."""
