"""Jobs for the manually maintained rosters of each entity's payroll contacts."""
