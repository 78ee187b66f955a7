"""Jobs over the estate's tables: reports, refresh jobs and their checks."""
