"""Models trained on the logs and the catalog to cover cases that hand-written rules cannot."""
