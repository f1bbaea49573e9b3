"""The BI layer: the operator dimension, the session fact, and the rollups and reports built on them."""
