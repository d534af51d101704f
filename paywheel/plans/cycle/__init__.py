"""The monthly payroll cycle as a single job: backup, validation, import, sync and audit logging."""
