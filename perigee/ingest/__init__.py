"""Parse raw response bodies into typed, validated approaches and risk assessments."""
