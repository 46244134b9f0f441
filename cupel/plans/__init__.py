"""Pipelines that span multiple layers: daily refresh, quality-gated promotion, replay and ad-hoc SQL."""
