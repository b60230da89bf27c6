"""The search logic of one session, and the rollups across sessions."""
