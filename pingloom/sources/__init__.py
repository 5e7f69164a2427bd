"""Source readers. Every input has an explicit schema; schema inference is never used."""
