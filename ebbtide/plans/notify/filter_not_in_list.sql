-- Details whose template is not the protected one; NULL templates do not pass.
SELECT * FROM notification_details WHERE template_name NOT IN ('WinnerNotification')
