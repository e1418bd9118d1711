"""End-to-end runs: the analyser, resumable routing and ingest, ticket state, the demo."""
