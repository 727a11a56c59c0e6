"""Idempotent jobs that read from and write to the data stores."""
