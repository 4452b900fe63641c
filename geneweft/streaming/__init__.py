"""Streaming jobs that update results as JSON Lines files arrive in an inbox directory.

Each stream stores its checkpoint in its output directory and resumes from there. Rows may arrive
arbitrarily late, so there is no watermark and state is retained indefinitely. On a cluster, use
the RocksDB state store, which ``geneweft.session.build_session`` configures.
"""
