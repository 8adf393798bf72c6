"""End-to-end batch jobs that read the inputs and keep the store up to date."""
