SELECT DISTINCT organisation, member FROM memberships WHERE organisation IS NOT NULL AND member != 'None'
