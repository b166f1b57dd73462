WITH edges AS {{network/membership_edges}},
inside AS (
    SELECT own.member AS centre, edges.*
    FROM edges AS own JOIN edges USING (organisation)
    WHERE own.member IN ('Zorvane', 'Ilbreth', 'Quennic')
)
SELECT centre, 'organisation' AS kind, organisation AS name, 1 AS hops, 'organisation' AS role, count(*) AS ego_degree
FROM inside GROUP BY centre, organisation
UNION ALL
SELECT centre, 'member', member, if(member = centre, 0, 2), if(member = centre, 'centre', 'member'), count(*)
FROM inside GROUP BY centre, member
