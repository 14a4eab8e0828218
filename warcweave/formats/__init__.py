"""Per-document helpers that run inside Arrow-batched Python UDFs on executors.

Each helper takes the bytes of one document and returns text or a small structure. They hold no
state between rows and never touch the network or the file system.
"""
