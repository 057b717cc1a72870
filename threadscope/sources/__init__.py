"""Inputs and outputs: archive CSV typing, topic message decoding and encoding, table loading, versioned outputs."""
