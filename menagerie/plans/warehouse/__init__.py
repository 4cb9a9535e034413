"""The staging and core layers: deployment, maintenance, history and dimensions."""
