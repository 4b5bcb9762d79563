"""Writers: single named files per tenant, CSV in a tenant's encoding, the archive log."""
